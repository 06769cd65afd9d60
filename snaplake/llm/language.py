"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts on the executors and collects only the totals per
language and hash bucket. The log-probability matrix is broadcast, and each batch of texts is scored
by gathering the entries for the buckets that occur in it.

The posterior only compares the known languages, so it is close to 1 for any long text. Goodness of
fit is measured separately, as the fraction of the text's highest-order n-grams that are common in
the predicted language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.functions.columns import named
from snaplake.llm.frames import with_derived_columns
from snaplake.llm.words import iter_text_slices, text_udf

UNDETERMINED = "und"

# Size limit for the collected and broadcast matrix: 256 languages at 16 hash bits, or 64 MB.
_MAX_CELLS = 2**24
_COMMON_GRAM_COVERAGE = 0.95
_HASH_MULTIPLIER = np.uint32(2654435761)
_SPACE = np.uint32(ord(" "))


@dataclass(frozen=True)
class LanguageModel:
    """A trained naive Bayes model.

    ``log_likelihood`` has one row per entry of the sorted ``languages`` and one column per bucket.
    """

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_likelihood: np.ndarray
    max_order: int

    def usual_buckets(self) -> np.ndarray:
        """Return a mask of the most likely buckets that cover most of each language's n-grams."""
        sorted_log_probs = np.sort(self.log_likelihood, axis=1)
        is_rare = (
            np.exp(sorted_log_probs.astype(float)).cumsum(axis=1)
            < 1 - _COMMON_GRAM_COVERAGE
        )
        threshold = np.take_along_axis(
            sorted_log_probs, is_rare.sum(axis=1, keepdims=True), axis=1
        )
        # Always exclude the least likely (mostly unseen) buckets, even with little training data.
        return (self.log_likelihood >= threshold) & (
            self.log_likelihood > sorted_log_probs[:, :1]
        )


def train_language_model(
    docs: DataFrame,
    *,
    max_order: int = 3,
    hash_bits: int = 16,
    smoothing: float = 0.1,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a model on the 1- to ``max_order``-grams of every labelled text, without truncation.

    Rows with a null label or text are skipped, and duplicate rows are counted each time. With no
    examples, the model has no languages. Raises ``ValueError`` if there are too many languages to
    broadcast the matrix; reduce ``hash_bits`` to allow more.
    """
    examples = docs.select(
        named(label_col).cast("string").alias("lang"), named(text_col).alias("text")
    )
    examples = examples.dropna()
    n_buckets = 2**hash_bits
    max_languages = _MAX_CELLS >> hash_bits
    texts_per_language = dict(
        examples.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(texts_per_language) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages do not fit {hash_bits} hash bits"
        )
    languages = tuple(sorted(texts_per_language))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * n_buckets, np.int64)
        for batch in batches:
            language_ids = pc.index_in(
                batch["lang"], pa.array(languages, batch["lang"].type)
            ).to_numpy()
            for text_slice in iter_text_slices(batch["text"]):
                code_points, offsets, _ = _encode_texts(batch["text"][text_slice])
                row_offsets = np.repeat(
                    language_ids[text_slice] * n_buckets, np.diff(offsets)
                )
                for bucket_ids, is_valid in _hash_ngrams(
                    code_points, offsets, max_order, hash_bits
                ):
                    np.add.at(counts, (row_offsets + bucket_ids)[is_valid], 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})

    partial_counts = examples.mapInArrow(count_ngrams, "cell long, n long")
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), n_buckets), smoothing)
    counts.ravel()[total_counts["cell"].to_numpy()] += total_counts["n"].to_numpy()
    text_counts = np.array(
        [texts_per_language[language] for language in languages], float
    )
    log_likelihood = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        languages, np.log(text_counts / text_counts.sum()), log_likelihood, max_order
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its posterior ``lang_score`` and ``lang_fit``, based on the full text.

    ``lang_fit`` ranges from 0 to 1: about 0.85 for ordinary text, and near 0 for random letters or
    scripts not seen in training.

    Null texts and texts without letters get ``und`` and zero scores, as do all texts if the model
    has no languages. Ties go to the language that sorts first. There is no limit on text length; a
    task needs about 50 bytes per character. Duplicate rows get the same result, existing columns
    with the output names are overwritten, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.log_likelihood, model.usual_buckets())
    )
    labels = np.array([*model.languages, UNDETERMINED])
    log_prior = model.log_prior
    max_order = model.max_order

    def predict_language(texts: pa.Array) -> pa.Array:
        predicted_ids = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        fit = np.zeros(len(texts))
        if len(log_prior) and len(texts):
            (log_likelihood, common_buckets), (code_points, offsets, has_letter) = (
                broadcast_model.value,
                _encode_texts(texts),
            )
            ngrams_by_order = list(
                _hash_ngrams(
                    code_points,
                    offsets,
                    max_order,
                    log_likelihood.shape[1].bit_length() - 1,
                )
            )
            log_joint = log_prior + _compute_log_likelihoods(
                ngrams_by_order, offsets, log_likelihood
            )
            predicted_ids = np.where(has_letter, log_joint.argmax(axis=1), -1)
            score = has_letter / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            fit = has_letter * _compute_common_gram_ratio(
                *ngrams_by_order[-1], offsets, common_buckets, predicted_ids
            )
        columns = [
            pa.array(labels[predicted_ids], pa.string()),
            pa.array(score),
            pa.array(fit),
        ]
        return pa.StructArray.from_arrays(columns, ["pred", "score", "fit"])

    predict_udf = text_udf(
        predict_language, "pred string, score double, fit double", once=True
    )
    return with_derived_columns(
        docs,
        predict_udf(named(text_col)),
        lambda prediction: {
            f"lang_{name}": prediction[name] for name in ("pred", "score", "fit")
        },
    )


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points, text offsets and a per-text has-letter mask.

    Each text is padded with spaces, and each run of non-letter ASCII collapses to a single space.
    """
    lowered = pc.utf8_lower(texts.fill_null("")).to_pylist()
    offsets = np.cumsum([0, *(len(text) + 2 for text in lowered)])
    code_points = np.frombuffer(
        "".join(f" {text} " for text in lowered).encode("utf-32-le"), np.uint32
    )
    is_letter = (code_points >= ord("a")) & (code_points <= ord("z"))
    non_ascii_indices = np.flatnonzero(code_points > 0x7F)
    is_word_char = is_letter.copy()
    is_word_char[non_ascii_indices] = True
    is_letter[non_ascii_indices] = np.strings.isalpha(
        code_points[non_ascii_indices].view("<U1")
    )

    keep_mask = is_word_char.copy()
    keep_mask[1:] |= is_word_char[:-1]
    keep_mask[offsets[:-1]] = True
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    normalized = np.where(is_word_char, code_points, _SPACE)[keep_mask]
    return (
        normalized,
        np.append(0, np.cumsum(lengths)),
        np.logical_or.reduceat(is_letter, offsets[:-1]),
    )


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, max_order: int, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the bucket of the n-gram ending at each character and a validity mask.

    An n-gram is valid if it does not cross a text boundary.
    """
    hashes = np.zeros_like(code_points)
    is_valid = np.ones(len(code_points), bool)
    for _ in range(max_order):
        hashes = (np.roll(hashes, 1) + code_points) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint32(15)
        yield (hashes >> np.uint32(32 - hash_bits)).astype(np.intp), is_valid
        is_valid = np.roll(is_valid, 1)
        is_valid[offsets[:-1]] = False


def _compute_log_likelihoods(
    ngrams_by_order: list[tuple[np.ndarray, np.ndarray]],
    offsets: np.ndarray,
    log_likelihood: np.ndarray,
) -> np.ndarray:
    """Multiply the sparse n-gram counts by the log-likelihood matrix, giving one row per text."""
    totals = np.zeros((len(offsets) - 1, len(log_likelihood)))
    for bucket_ids, is_valid in ngrams_by_order:
        invalid_indices = np.flatnonzero(~is_valid)
        for language_id, row in enumerate(log_likelihood):
            log_probs = row.take(bucket_ids)
            log_probs[invalid_indices] = 0
            totals[:, language_id] += np.add.reduceat(log_probs, offsets[:-1])
    return totals


def _compute_common_gram_ratio(
    bucket_ids: np.ndarray,
    is_valid: np.ndarray,
    offsets: np.ndarray,
    common_buckets: np.ndarray,
    predicted_ids: np.ndarray,
) -> np.ndarray:
    """Return the fraction of each text's n-grams that are common in its predicted language."""
    is_common = (
        common_buckets.take(
            np.repeat(predicted_ids * common_buckets.shape[1], np.diff(offsets))
            + bucket_ids
        )
        & is_valid
    )
    n_common, n_total = (
        np.add.reduceat(mask, offsets[:-1], dtype=np.int64)
        for mask in (is_common, is_valid)
    )
    return n_common / np.maximum(n_total, 1)
