"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences sums the subsequence kernel over their pairs of distinct words. A
Nystroem approximation over landmark words makes the SVM linear: each distinct word gets one
weight, and a sentence's margin is the sum of its word weights minus 1, so benign words can have
zero weight. A text's score is a logistic function of features aggregated from its sentence margins.

Labels may apply to sentences or to longer texts (multiple-instance learning). Every sentence of a
clean text is a negative example. For a toxic text, the highest-scoring sentences are selected as
positives and the SVM is refitted. Finally, the training data is augmented with obfuscated variants
of the learned toxic words, each with one character inserted or deleted.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.functions.columns import named
from snaplake.llm.disguises import ObfuscationMatcher, letters_of
from snaplake.llm.string_kernel import SubsequenceKernel
from snaplake.llm.words import Words, iter_text_slices

_SENTENCE_TERMINATORS = np.frombuffer(b".!?", np.uint8)
# Four or more space-separated single letters, in Python and Arrow regex syntax respectively.
_SPACED_LETTERS_PATTERN = re.compile(r"(?<!\S)[^\W\d_](?: [^\W\d_]){3,}(?![^\W\d_])")
_SPACED_LETTERS_PREFILTER = r"(^|\s)\pL \pL \pL \pL"
# Fraction of a toxic text's sentences assumed to be toxic (at least one sentence).
_TOXIC_PRIOR = 0.12
_BIAS = -1.0
# Sentences at or below this margin add nothing to the score and are not relabelled as toxic.
_SUSPECT_MARGIN = -0.5
_RELABEL_ROUNDS = 2
_HOLDOUT_INTERVAL = 3
_STEM_LENGTH = 6
# Words that exceed this margin on their own are augmented with obfuscated variants, each of which
# is repeated _OBFUSCATION_WEIGHT times.
_CONFIDENT_MARGIN = 0.5
_OBFUSCATION_WEIGHT = 4
_OBFUSCATION_SIMILARITY = 0.3
_MIN_OBFUSCATED_LENGTH = 4
_CACHE_BYTES = 2**26
_BYTES_PER_ENTRY = 100
_ROWS_PER_BATCH = 1_000

KernelFactory = Callable[[Sequence[str]], SubsequenceKernel]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    A word's weight is ``kernel(word) @ coefficients``. ``link`` holds the logistic regression
    weights that map text-level features to log odds.
    """

    kernel: SubsequenceKernel
    coefficients: np.ndarray
    link: np.ndarray
    disguises: ObfuscationMatcher


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_texts: int = 1_000,
    max_chars: int = 10_000,
    landmarks: int = 320,
    decay: float = 0.8,
    power: int = 2,
    cost: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on the texts whose id is labelled 0 or 1 in ``labels``.

    The training sample is bounded: it takes the ``max_texts`` ids with the smallest hash per class,
    then keeps their distinct texts of at most ``max_chars`` characters. Scores are calibrated to
    the toxic rate across all labels. Null labels, ids and texts are ignored, and an id with both
    labels is treated as toxic. Unless both classes have examples, the model predicts the smoothed
    toxic rate for every text.
    """
    max_label = F.max(named(label_col).cast("int")).alias("toxic")
    labels_by_id = labels.groupBy(named(id_col).alias("id")).agg(max_label).dropna()
    class_counts = dict(
        labels_by_id.filter(F.col("toxic").isin(0, 1))
        .groupBy("toxic")
        .count()
        .collect()
    )
    clean_ids, toxic_ids = (
        labels_by_id.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("id"))
        .limit(max_texts)
        for label in (0, 1)
    )
    texts = docs.select(named(id_col).alias("id"), named(text_col).alias("text"))
    labelled_texts = texts.join(F.broadcast(clean_ids.union(toxic_ids)), "id")
    texts_by_id = labelled_texts.filter(F.length("text") <= max_chars).groupBy(
        "id", "toxic"
    )
    deduplicated = (
        texts_by_id.agg(F.min("text").alias("text")).select("text", "toxic").distinct()
    )
    sample = deduplicated.toArrow().sort_by(
        [("text", "ascending"), ("toxic", "ascending")]
    )

    toxic_rate = (class_counts.get(1, 0) + 0.5) / (sum(class_counts.values()) + 2)
    examples = sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1
    return _fit_model(
        *examples,
        toxic_rate,
        landmarks,
        partial(SubsequenceKernel, decay=decay, power=power),
        cost,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1, computed from every sentence of the text.

    Case is ignored, as are digits and punctuation within a word, and space-separated letters are
    joined. Toxic words obfuscated with one space, masked letter or inserted letter are detected.

    A null or empty text scores the same as one with no suspect sentences. Texts and words are never
    truncated; a task needs about 30 bytes of memory per byte of its longest text. Duplicate rows
    get the same score, an existing ``toxicity`` column is overwritten, and empty input gives empty
    output.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score_words = _memoize_batched(
            lambda words: model.kernel(words) @ model.coefficients
        )
        score_tokens = _memoize_batched(
            lambda tokens: score_words(model.disguises.readings(tokens))
        )
        for texts in batches:
            text_features = []
            for text_slice in iter_text_slices(texts):
                sentences = _Sentences(texts[text_slice], model.disguises)
                margins = sentences.sums(score_tokens(sentences.vocabulary)) + _BIAS
                text_features.append(sentences.evidence(margins))
            yield pa.array(_sigmoid(np.vstack(text_features) @ model.link))

    return docs.withColumn(
        "toxicity", F.arrow_udf(score_batches, "double")(named(text_col))
    )


class _Sentences:
    """A batch of texts split into sentences of dictionary-encoded words.

    Sentence ``s`` belongs to text ``owner[s]``, and its distinct words start at
    ``codes[starts[s]]``.
    """

    def __init__(self, texts: pa.Array, matcher: ObfuscationMatcher):
        has_spaced_letters = pc.match_substring_regex(
            texts, _SPACED_LETTERS_PREFILTER
        ).fill_null(False)
        collapsed_texts = [
            _SPACED_LETTERS_PATTERN.sub(lambda match: match[0].replace(" ", ""), text)
            for text in texts.filter(has_spaced_letters).to_pylist()
        ]
        words = Words(
            pc.replace_with_mask(
                texts, has_spaced_letters, pa.array(collapsed_texts, texts.type)
            )
        )
        is_sentence_start = np.zeros(len(words) + 1, bool)
        is_sentence_start[1:] = np.isin(
            words.data[words.ends - 1], _SENTENCE_TERMINATORS
        )
        is_sentence_start[
            np.searchsorted(words.begins, np.flatnonzero(words.data == ord("\n")))
        ] = True
        is_sentence_start[0] = True
        codes, distinct_words = words.encoded()
        codes, rejoined_words = codes.copy(), {}
        for pos, toxic_word in matcher.broken(codes, distinct_words):
            if not is_sentence_start[pos + 1]:
                codes[pos : pos + 2] = len(distinct_words) + rejoined_words.setdefault(
                    toxic_word.encode(), len(rejoined_words)
                )
        self.vocabulary = [
            *distinct_words.to_numpy(zero_copy_only=False).tolist(),
            *rejoined_words,
        ]
        vocab_size = max(len(self.vocabulary), 1)
        unique_pairs = pc.unique(
            pa.array(np.cumsum(is_sentence_start[:-1]) * vocab_size + codes)
        ).to_numpy()
        sentence_ids, self.codes = np.divmod(unique_pairs, vocab_size)
        self.starts = np.flatnonzero(np.diff(sentence_ids, prepend=0))
        self.owner = words.owner[is_sentence_start[:-1]]
        self.n_texts = len(texts)
        self.word_owner = self.owner[sentence_ids - 1]

    def sums(self, word_weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_weights[self.codes], self.starts)

    def among_top(self, values: np.ndarray, fraction: float) -> np.ndarray:
        """Return a mask of the top ``fraction`` of sentences in each text, ranked by ``values``."""
        rank = np.empty(len(values))
        rank[np.lexsort((-values, self.owner))] = np.arange(len(values))
        rank -= np.searchsorted(self.owner, self.owner)
        return rank < fraction * np.bincount(self.owner)[self.owner]

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Return per-text features: an intercept and the max, total and density of toxicity."""
        scores = np.clip(margins, _SUSPECT_MARGIN, 1) - _SUSPECT_MARGIN
        max_score = np.zeros(self.n_texts)
        np.maximum.at(max_score, self.owner, scores)
        total_score = np.bincount(self.owner, scores, self.n_texts)
        density = total_score / (
            np.bincount(self.word_owner, minlength=self.n_texts) / 50 + 1
        )
        return np.column_stack(
            [np.ones(self.n_texts), max_score, np.log1p(total_score), np.sqrt(density)]
        )


def _memoize_batched(
    compute: Callable[[list], np.ndarray],
) -> Callable[[list], np.ndarray]:
    cache, cache_bytes = {}, 0

    def memoized(words: list) -> np.ndarray:
        nonlocal cache, cache_bytes
        if cache_bytes > _CACHE_BYTES:
            cache, cache_bytes = {}, 0
        misses = list({word: None for word in words if word not in cache})
        cache_bytes += sum(map(len, misses)) + _BYTES_PER_ENTRY * len(misses)
        cache.update(zip(misses, compute(misses).tolist()))
        return np.fromiter(map(cache.__getitem__, words), float, len(words))

    return memoized


def _fit_model(
    texts: pa.Array,
    is_toxic: np.ndarray,
    toxic_rate: float,
    n_landmarks: int,
    make_kernel: KernelFactory,
    cost: float,
) -> ToxicityModel:
    sentences = _Sentences(texts, ObfuscationMatcher())
    in_toxic_text = is_toxic[sentences.owner]
    if in_toxic_text.all() or not in_toxic_text.any():
        link = np.array([np.log(toxic_rate / (1 - toxic_rate)), 0, 0, 0])
        return ToxicityModel(make_kernel([]), np.zeros(0), link, ObfuscationMatcher())

    word_to_id = {}
    normalised_words = map(letters_of, sentences.vocabulary)
    word_ids = np.array(
        [word_to_id.setdefault(word, len(word_to_id)) for word in normalised_words]
    )
    words = list(word_to_id)
    codes = word_ids[sentences.codes]
    # Pool counts across words with the same stem, which helps when each occurs only once.
    stem_ids = np.unique([word[:_STEM_LENGTH] for word in words], return_inverse=True)[
        1
    ]
    log_odds = _compute_word_log_odds(codes, sentences.word_owner, is_toxic)
    log_odds += _compute_word_log_odds(stem_ids[codes], sentences.word_owner, is_toxic)[
        stem_ids
    ]
    clean_counts = np.bincount(codes, ~is_toxic[sentences.word_owner])
    landmarks = _select_landmarks(
        words, log_odds, clean_counts, n_landmarks, make_kernel
    )
    kernel = make_kernel(landmarks)
    whitening = _inverse_matrix_sqrt(kernel(landmarks))
    features = _compute_sentence_features(
        kernel(words, np.float16), codes, sentences.starts, whitening
    )

    margins = np.maximum.reduceat(log_odds[codes], sentences.starts)
    weights = np.zeros(kernel.size)
    # The SVM overfits its clean training examples, so hold some out for calibration.
    is_holdout = ~is_toxic & (np.cumsum(~is_toxic) % _HOLDOUT_INTERVAL == 1)
    clean_labels = np.where(is_holdout[sentences.owner], 0, -1)
    is_candidate = in_toxic_text
    for _ in range(1 + _RELABEL_ROUNDS):
        is_positive = sentences.among_top(margins, _TOXIC_PRIOR) & is_candidate
        labels = np.where(in_toxic_text, is_positive, clean_labels)
        weights = _fit_svm(features, labels, cost, weights)
        margins = _compute_margins(features, weights)
        is_candidate = margins > _SUSPECT_MARGIN

    def embed_words(batch: list[str]) -> np.ndarray:
        return (kernel(batch) @ whitening).astype(np.float32)

    # Do not augment toxic words that are as similar to a benign word as to an obfuscated variant.
    margins = _compute_margins(embed_words(landmarks), weights)
    benign_similarity = kernel(landmarks)[:, margins < 0].max(axis=1, initial=0)
    toxic_words = list(
        compress(
            landmarks,
            (margins > _CONFIDENT_MARGIN)
            & (benign_similarity < _OBFUSCATION_SIMILARITY),
        )
    )
    obfuscated_features = np.repeat(
        embed_words(_generate_obfuscations(toxic_words, set(words))),
        _OBFUSCATION_WEIGHT,
        axis=0,
    )
    labels = np.append(labels, np.ones(len(obfuscated_features), int))
    weights = _fit_svm(
        np.vstack([features, obfuscated_features]), labels, cost, weights
    )

    text_features = sentences.evidence(_compute_margins(features, weights))
    link = _fit_logistic_regression(
        text_features[is_toxic | is_holdout],
        is_toxic[is_toxic | is_holdout],
        toxic_rate,
    )
    suspect_words = compress(
        landmarks, _compute_margins(embed_words(landmarks), weights) > _SUSPECT_MARGIN
    )
    suspect_words = (
        word for word in suspect_words if len(word) >= _MIN_OBFUSCATED_LENGTH
    )
    matcher = ObfuscationMatcher(suspect_words, texts.filter(~is_toxic))
    return ToxicityModel(kernel, whitening @ weights, link, matcher)


def _generate_obfuscations(toxic_words: list[str], vocabulary: set[str]) -> list[str]:
    """Return variants with one character inserted or deleted, excluding words in ``vocabulary``."""
    splits = [
        (word[:pos], word[pos:]) for word in toxic_words for pos in range(1, len(word))
    ]
    insertions = [f"{head}_{tail}" for head, tail in splits]
    deletions = [
        head + tail[1:]
        for head, tail in splits
        if len(tail) > 1 and len(head + tail) > 6
    ]
    return [word for word in insertions + deletions if word not in vocabulary]


def _compute_word_log_odds(
    codes: np.ndarray, text_indices: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the smoothed log odds of each word occurring in a toxic rather than a clean text.

    The toxic text that contributes most to each word is excluded, because a single text cannot
    distinguish a toxic word from any other rare word.
    """
    pair_keys, counts = np.unique(
        codes * len(is_toxic) + text_indices, return_counts=True
    )
    word_ids, text_ids = np.divmod(pair_keys, len(is_toxic))
    base_rate = is_toxic[text_ids].mean()
    toxic_weights = np.sqrt(counts) * is_toxic[text_ids]
    max_weights = np.zeros(word_ids.max() + 1)
    np.maximum.at(max_weights, word_ids, toxic_weights)
    toxic_freq = (np.bincount(word_ids, toxic_weights) - max_weights) / base_rate
    clean_freq = np.bincount(word_ids, np.sqrt(counts) * ~is_toxic[text_ids]) / (
        1 - base_rate
    )
    return np.log((toxic_freq + 8) / (clean_freq + 8))


def _select_landmarks(
    words: list[str],
    log_odds: np.ndarray,
    clean_counts: np.ndarray,
    n_landmarks: int,
    make_kernel: KernelFactory,
) -> list[str]:
    """Select the words with the highest log odds, and as many similar clean ones (hard negatives)."""
    top_indices = np.argsort(-log_odds, kind="stable")[: (n_landmarks + 1) // 2]
    max_similarity = make_kernel([words[index] for index in top_indices])(
        words, np.float16
    ).max(axis=1)
    confusion_scores = max_similarity.astype(float) ** 2 * np.sqrt(clean_counts)
    confusion_scores[top_indices] = -1
    hard_negatives = np.argsort(-confusion_scores, kind="stable")[: n_landmarks // 2]
    return [words[index] for index in np.union1d(top_indices, hard_negatives)]


def _compute_sentence_features(
    similarities: np.ndarray,
    codes: np.ndarray,
    starts: np.ndarray,
    whitening: np.ndarray,
) -> np.ndarray:
    """Return the Nystroem features of each sentence."""
    bounds = np.append(starts, len(codes))
    features = np.empty((len(starts), len(whitening)), np.float32)
    for offset in range(0, len(starts), _ROWS_PER_BATCH):
        batch_bounds = bounds[offset : offset + _ROWS_PER_BATCH + 1]
        rows = similarities[codes[batch_bounds[0] : batch_bounds[-1]]].astype(
            np.float32
        )
        sums = np.add.reduceat(rows, batch_bounds[:-1] - batch_bounds[0])
        features[offset : offset + _ROWS_PER_BATCH] = sums @ whitening.astype(
            np.float32
        )
    return features


def _inverse_matrix_sqrt(gram: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(float))
    return eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-4))


def _compute_margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features @ weights.astype(np.float32) + _BIAS


def _fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float, weights: np.ndarray
) -> np.ndarray:
    """Minimise the squared hinge loss with Newton's method. Rows labelled 0 are ignored."""
    prev_support = None
    for _ in range(20):
        support = np.flatnonzero(
            (labels * _compute_margins(features, weights) < 1) & (labels != 0)
        )
        if np.array_equal(support, prev_support):
            break
        prev_support = support
        hessian = np.eye(len(weights)) / (2 * cost)
        rhs = np.zeros(len(weights))
        for batch_indices in np.array_split(
            support, len(support) // _ROWS_PER_BATCH + 1
        ):
            rows = features[batch_indices]
            hessian += rows.T @ rows
            rhs += (labels[batch_indices] - _BIAS) @ rows
        weights = np.linalg.solve(hessian, rhs)
    return weights


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Fit a logistic regression with the classes reweighted to match ``toxic_rate``."""
    sample_weights = np.where(
        is_toxic, toxic_rate / is_toxic.mean(), (1 - toxic_rate) / (1 - is_toxic.mean())
    )
    penalty = np.diag([1e-3, *[0.3] * (features.shape[1] - 1)])
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - is_toxic)) + penalty @ weights
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted)) @ features
            + penalty
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
