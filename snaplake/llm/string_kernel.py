"""Gap-weighted subsequence kernel for word similarity (Lodhi et al., 2002).

Words are similar if they share three-character subsequences. Each occurrence is down-weighted by
the number of characters it skips, so an insertion or deletion only moderately lowers the
similarity. Word boundaries count as characters. The kernel is normalised to 1 for identical
words, and raised to a power so that words sharing only a syllable have low similarity.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

# Occurrences with a longer span have negligible weight, and omitting them keeps the cost linear
# in the word length.
_MAX_SPAN = 6
# Offsets of an occurrence's second and third characters from its first.
_PATTERNS = list(combinations(range(1, _MAX_SPAN), 2))
_SKIP_BITS = (_MAX_SPAN - 3).bit_length()
_BITS_PER_LETTER = 21
_LETTERS_AT_ONCE = 10_000

SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


class SubsequenceKernel:
    """Computes similarities between input words and a fixed set of landmark words."""

    def __init__(self, landmarks: Sequence[str], decay: float, power: int):
        self.landmarks = list(landmarks)
        self.decay = decay
        self.power = power
        self.size = len(landmarks)
        entries = [
            _compute_subsequence_features([word], decay)[1:]
            for word in ["", *landmarks]
        ]
        features, weights = map(np.concatenate, zip(*entries))
        landmark_ids = np.repeat(
            np.arange(-1, self.size),
            [len(word_features) for word_features, _ in entries],
        )
        order = np.argsort(features)
        self._owners = landmark_ids[order]
        self._features = features[order]
        self._weights = weights[order]

    def __call__(self, words: Sequence[str], dtype: type = np.float32) -> np.ndarray:
        """Return the similarity matrix, with one row per word and one column per landmark."""
        similarities = np.zeros((len(words), self.size), dtype)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        long_indices = np.flatnonzero(lengths > _LETTERS_AT_ONCE)
        short_words = list(words)
        for index in long_indices:
            short_words[index], lengths[index] = "", 0
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(lengths + 2) // _LETTERS_AT_ONCE)) + 1
        ).tolist()
        for batch in map(slice, [0, *boundaries], [*boundaries, len(words)]):
            entries = _compute_subsequence_features(short_words[batch], self.decay)
            similarities[batch] = (
                self._products(entries, len(short_words[batch])) ** self.power
            )
        for index in long_indices:
            similarities[index] = self._long_products(words[index]) ** self.power
        return similarities

    def _products(self, entries: SparseEntries, n_words: int) -> np.ndarray:
        word_ids, features, weights = entries
        run_starts = _find_run_starts(features)
        run_lengths = np.diff(run_starts, append=len(features))
        start, end = (
            self._features.searchsorted(features[run_starts], side)
            for side in ("left", "right")
        )
        start, match_counts = start.repeat(run_lengths), (end - start).repeat(
            run_lengths
        )
        match_indices = (start - np.cumsum(match_counts) + match_counts).repeat(
            match_counts
        )
        match_indices += np.arange(len(match_indices))
        flat_indices = (word_ids * self.size).repeat(match_counts) + self._owners.take(
            match_indices
        )
        terms = weights.repeat(match_counts) * self._weights.take(match_indices)
        return np.bincount(flat_indices, terms, n_words * self.size).reshape(
            n_words, self.size
        )

    def _long_products(self, word: str) -> np.ndarray:
        """Compute landmark dot products for one word of any length, in chunks to limit memory."""
        products, squared_norm = np.zeros(self.size), 0.0
        for features, weights in _iter_subsequence_chunks(word, self.decay):
            products += self._products((np.zeros_like(features), features, weights), 1)[
                0
            ]
            squared_norm += weights @ weights
        return products / np.sqrt(squared_norm)


def _compute_subsequence_features(words: Sequence[str], decay: float) -> SparseEntries:
    """Return L2-normalised feature vectors for a small batch of words.

    The result is sparse: parallel arrays of word index, subsequence and weight. Characters are
    dictionary-encoded so that an occurrence's subsequence, word index and skip count pack into
    one integer, and a plain sort groups the occurrences to be summed.
    """
    code_points = _to_code_points("".join(f" {word} " for word in words))
    alphabet, letters = np.unique(code_points.astype(np.int64), return_inverse=True)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word_ids = np.repeat(np.arange(len(words)), lengths)
    letter_bits = len(alphabet).bit_length()
    word_bits = len(words).bit_length()

    codes = []
    for second, third in _PATTERNS:
        count = max(len(letters) - third, 0)
        triple = (
            letters[:count] << letter_bits | letters[second:][:count]
        ) << letter_bits | letters[third:]
        code = (triple << word_bits | word_ids[third:]) << _SKIP_BITS | third - 2
        codes.append(code[word_ids[:count] == word_ids[third:]])
    codes = np.sort(np.concatenate(codes))
    run_starts = _find_run_starts(codes >> _SKIP_BITS)
    weights = np.add.reduceat(
        (decay ** np.arange(_MAX_SPAN))[codes & 2**_SKIP_BITS - 1], run_starts
    )
    entry_keys = codes[run_starts] >> _SKIP_BITS
    entry_word_ids = entry_keys & 2**word_bits - 1
    triples = entry_keys >> word_bits

    triple_starts = _find_run_starts(triples)
    features = _pack_code_points(
        *(
            alphabet[triples[triple_starts] >> n * letter_bits & 2**letter_bits - 1]
            for n in (2, 1, 0)
        )
    )
    features = features.repeat(np.diff(triple_starts, append=len(triples)))
    return (
        entry_word_ids,
        features,
        weights / np.sqrt(np.bincount(entry_word_ids, weights**2))[entry_word_ids],
    )


def _iter_subsequence_chunks(
    word: str, decay: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a word's distinct subsequences and their weights in chunks.

    Positions are processed in character order, so a subsequence's weight is final once all
    positions of its first character have been processed.
    """
    letters = _to_code_points(f" {word} ")
    sorted_positions = np.argsort(letters, kind="stable")
    features = np.zeros(0, np.int64)
    weights = []
    for chunk in np.array_split(
        sorted_positions, len(letters) // (8 * _LETTERS_AT_ONCE) + 1
    ):
        features, weights = [features], [weights]
        for second, third in _PATTERNS:
            starts = chunk[chunk + third < len(letters)]
            features.append(
                _pack_code_points(
                    letters[starts], letters[starts + second], letters[starts + third]
                )
            )
            weights.append(np.full(len(starts), decay ** (third - 2)))
        features, inverse = np.unique(np.concatenate(features), return_inverse=True)
        weights = np.bincount(inverse, np.concatenate(weights))
        n_complete = np.searchsorted(
            features, int(letters[chunk[-1]]) << 2 * _BITS_PER_LETTER
        )
        yield features[:n_complete], weights[:n_complete]
        features = features[n_complete:]
        weights = weights[n_complete:]
    yield features, weights


def _pack_code_points(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    return (
        first.astype(np.int64) << _BITS_PER_LETTER | second
    ) << _BITS_PER_LETTER | third


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(sorted_values)]
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
