"""A vector-approximation file (VA-file; Weber, Schek and Blott, 1998) for inner product search.

Each dimension is quantized into cells, and a vector is approximated by its cell indices. Scanning
the approximations gives a lower and an upper bound on each vector's score. Exact vectors are then
read in descending order of upper bound (ascending minimum distance) until no remaining candidate
can displace the k-th result.
"""

from typing import NamedTuple

import numpy as np

# Sentinel that is lower than any score and can be negated without overflow.
NO_SCORE = -(2**62)
_BOUNDS_PER_BATCH = 2**20
_READS_PER_BATCH = 16


class ApproximationFile(NamedTuple):
    """Serialized vectors and their approximations, sorted by id.

    ``cells`` packs ``bits`` bits per component. ``limits`` holds the minimum and maximum of each
    cell in each dimension. ``vectors`` holds the exact components, ``item_bytes`` bytes each.
    """

    ids: bytes
    bits: int
    cells: bytes
    limits: bytes
    item_bytes: int
    vectors: bytes
    # For each vector, the number of duplicates in the file that have a lower id.
    lesser_copies: bytes


def build_approximation_file(
    ids: np.ndarray, vectors: np.ndarray, bits: int
) -> ApproximationFile:
    """Quantize the vectors and serialize them as a VA-file.

    Each dimension's distinct values are split evenly across cells, so an outlier widens only its
    own cell.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    cells = np.empty(vectors.shape, np.uint8)
    limits = np.zeros((2, vectors.shape[1], 2**bits), "<i4")
    for dim, column in enumerate(vectors.T):
        values, inverse = np.unique(column, return_inverse=True)
        value_cells = np.arange(len(values)) * 2**bits // len(values)
        used_cells, starts, sizes = np.unique(
            value_cells, return_index=True, return_counts=True
        )
        limits[:, dim, used_cells] = values[starts], values[starts + sizes - 1]
        cells[:, dim] = value_cells[inverse]
    packed_cells = np.packbits(np.unpackbits(cells.reshape(-1, 1), axis=1)[:, -bits:])
    item_bytes = np.min_scalar_type(-np.abs(vectors).max() - 1).itemsize
    exact_vectors = vectors.astype(f"<i{item_bytes}")

    ranks_by_vector = {}
    duplicate_ranks = np.empty(len(ids), "<i4")
    for row, (vec_id, vector) in enumerate(zip(ids.tolist(), exact_vectors)):
        rank_by_id = ranks_by_vector.setdefault(vector.tobytes(), {})
        duplicate_ranks[row] = rank_by_id.setdefault(vec_id, len(rank_by_id))
    return ApproximationFile(
        ids.astype("<i8").tobytes(),
        bits,
        packed_cells.tobytes(),
        limits.tobytes(),
        item_bytes,
        exact_vectors.tobytes(),
        duplicate_ranks.tobytes(),
    )


class TopKSearch:
    """Track the top ``k`` ``scores`` and ``ids`` per query across the files scanned so far.

    Unfilled slots hold ``NO_SCORE``. If ``own_ids`` is given, each query excludes vectors with
    its own id.
    """

    def __init__(self, queries: np.ndarray, k: int, own_ids: np.ndarray | None = None):
        self._queries = queries
        self._k = k
        self._own_ids = own_ids
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.vectors_read = 0

    def scan(self, va_file: ApproximationFile) -> None:
        num_dims = self._queries.shape[1]
        # Duplicates tie, so only their k lowest ids qualify, plus one in case of a self-match.
        eligible_rows = np.flatnonzero(
            np.frombuffer(va_file.lesser_copies, "<i4") <= self._k
        )
        ids = np.frombuffer(va_file.ids, "<i8")
        exact_vectors = np.frombuffer(
            va_file.vectors, f"<i{va_file.item_bytes}"
        ).reshape(-1, num_dims)
        boxes = _get_bounding_boxes(va_file, len(ids), num_dims)[eligible_rows]
        batch_size = max(
            1, _BOUNDS_PER_BATCH // max(len(eligible_rows), _READS_PER_BATCH * num_dims)
        )
        for start in range(0, len(self._queries), batch_size):
            batch_indices = np.arange(
                start, min(start + batch_size, len(self._queries))
            )
            query_indices, rows, bounds = self._candidates(
                batch_indices, ids[eligible_rows], boxes
            )
            self._read_until_certain(
                query_indices, eligible_rows[rows], bounds, ids, exact_vectors
            )

    def _candidates(
        self, batch_indices: np.ndarray, ids: np.ndarray, boxes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the (query, row) pairs that cannot be pruned, with their score upper bounds."""
        thresholds = self.scores[batch_indices, -1]
        if len(ids) >= self._k and (thresholds == NO_SCORE).any():
            lower_bounds = self._bounds(batch_indices, ids, boxes, side=-1)
            thresholds = np.maximum(
                thresholds, np.partition(lower_bounds, -self._k, axis=1)[:, -self._k]
            )
        upper_bounds = self._bounds(batch_indices, ids, boxes, side=1)
        candidates = np.flatnonzero(
            upper_bounds >= thresholds.astype(np.float32)[:, None]
        )
        query_offsets, rows = np.divmod(candidates, len(ids))
        bounds = (
            np.floor(upper_bounds[query_offsets, rows])
            .clip(max=-NO_SCORE)
            .astype(np.int64)
        )
        order = np.lexsort((-bounds, query_offsets))
        return batch_indices[query_offsets[order]], rows[order], bounds[order]

    def _bounds(
        self, batch_indices: np.ndarray, ids: np.ndarray, boxes: np.ndarray, side: int
    ):
        """Compute the upper (``side=1``) or lower (``side=-1``) score bound per query and row."""
        queries = self._queries[batch_indices].astype(np.float32)
        bounds = np.hstack([queries, side * np.abs(queries)]) @ boxes.T
        if self._own_ids is not None:
            starts, ends = (
                ids.searchsorted(self._own_ids[batch_indices], edge)
                for edge in ("left", "right")
            )
            for i in np.flatnonzero(starts < ends):
                bounds[i, starts[i] : ends[i]] = -np.inf
        return bounds

    def _read_until_certain(
        self,
        query_indices: np.ndarray,
        rows: np.ndarray,
        bounds: np.ndarray,
        ids: np.ndarray,
        exact_vectors: np.ndarray,
    ) -> None:
        """Score each query's candidates exactly until none can enter its top k.

        Candidates must be sorted by descending upper bound, then by id.
        """
        active, cursors, counts = np.unique(
            query_indices, return_index=True, return_counts=True
        )
        ends = cursors + counts
        while True:
            next_pos = np.minimum(cursors, ends - 1)
            margin = bounds[next_pos] - self.scores[active, -1].clip(min=NO_SCORE + 1)
            wins_tie = (margin == 0) & (ids[rows[next_pos]] < self.ids[active, -1])
            can_improve = (cursors < ends) & ((margin > 0) | wins_tie)
            active = active[can_improve]
            cursors = cursors[can_improve]
            ends = ends[can_improve]
            if not len(active):
                return
            positions = cursors[:, None] + np.arange(_READS_PER_BATCH)
            in_range = positions < ends[:, None]
            batch_rows = rows[np.minimum(positions, ends[:, None] - 1)]
            scores = np.einsum(
                "qd,qrd->qr",
                self._queries[active],
                exact_vectors[batch_rows].astype(np.int64),
            )
            self._offer(active, np.where(in_range, scores, NO_SCORE), ids[batch_rows])
            self.vectors_read += int(in_range.sum())
            cursors = cursors + _READS_PER_BATCH

    def _offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        scores = np.hstack([self.scores[query_indices], scores])
        ids = np.hstack([self.ids[query_indices], ids])
        top_k = np.lexsort((ids, -scores), axis=1)[:, : self._k]
        self.scores[query_indices] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, top_k, axis=1)


def _get_bounding_boxes(
    va_file: ApproximationFile, num_rows: int, num_dims: int
) -> np.ndarray:
    """Return each vector's cell midpoints followed by its cell radii."""
    bits = np.unpackbits(
        np.frombuffer(va_file.cells, np.uint8), count=num_rows * num_dims * va_file.bits
    )
    cells = (
        np.packbits(bits.reshape(num_rows, num_dims, va_file.bits), axis=2)[..., 0]
        >> 8 - va_file.bits
    )
    low, high = (
        np.frombuffer(va_file.limits, "<i4").reshape(2, num_dims, -1).astype(float)
    )
    midpoints, radii = (low + high) / 2, (high - low) / 2
    # Bounds are summed in float32, so pad each cell by more than the worst-case rounding error.
    radii += (np.abs(midpoints) + radii) * (num_dims + 8) * np.finfo(np.float32).eps
    return np.hstack(
        [
            arr.astype(np.float32)[np.arange(num_dims), cells]
            for arr in (midpoints, radii)
        ]
    )
