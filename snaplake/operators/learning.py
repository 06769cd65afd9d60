"""Listing classification and match scoring, using out-of-fold predictions to avoid label leakage."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.concurrency import run_concurrently
from snaplake.functions import text
from snaplake.functions.geo import COORDINATE_COLUMNS, haversine_km, is_valid_position
from snaplake.operators.ranking import top_n_per_group
from snaplake.operators.skew import lookup_join
from snaplake.operators.snapshots import PROCESS_DATE
from snaplake.sources.files import staged

NUM_FOLDS = 5
# Words are hashed into this many features, so the type model has no out-of-vocabulary words.
NUM_WORD_FEATURES = 2**13
# Limits the type names collected to the driver, and caps a model's matrix at 256 MB.
MAX_TYPES = 2**12

PAIR_KEYS = ["a", "b"]
FUZZY_MATCH_FIELDS = ("name", "street")
EXACT_MATCH_FIELDS = ("street", "city", "postal_code", "phone", "host")
_DISTANCE_HALF_LIVES_KM = (0.1, 5.0)
_NUM_MATCH_FEATURES = len(
    FUZZY_MATCH_FIELDS + EXACT_MATCH_FIELDS + _DISTANCE_HALF_LIVES_KM
)


class MatchWeights(NamedTuple):
    """Match model coefficients: the log odds each feature contributes on full agreement."""

    intercept: float
    loose: dict[str, float]
    exact: dict[str, float]
    # Keyed by half-life: the distance in km at which proximity decays to 0.5.
    near: dict[float, float]


def predict_types(listings: DataFrame) -> DataFrame:
    """Predict each listing's type with naive Bayes and return it alongside ``known_type``.

    The features are name tokens and flags for missing contact details. Listings are assigned to
    folds by id, and each fold is predicted by a model trained on the others. Raises ``ValueError``
    for more than ``MAX_TYPES`` distinct types, which suggests the column contains free text.
    """
    tokenized = staged(
        _with_tokens(listings).select(
            "id",
            text.null_if_empty(text.trim_and_lower("brewery_type")).alias("known_type"),
            _fold("id").alias("fold"),
            "tokens",
        )
    )
    vectorizer = HashingTF(
        numFeatures=NUM_WORD_FEATURES, inputCol="tokens", outputCol="features"
    )
    return _predict_out_of_fold(vectorizer.transform(tokenized), _fit_and_predict_types)


def score_reviews(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each review's ``score`` with a model not trained on its pair, in either id order."""
    pairs = with_match_evidence(count_verdicts(reviews), history).withColumn(
        "fold", _fold(*PAIR_KEYS)
    )
    scores = _predict_out_of_fold(
        pairs,
        lambda training, held_out: with_match_score(
            held_out, fit_match_model(training)
        ),
    )
    scored = lookup_join(
        _with_pair_keys(reviews), scores.select(*PAIR_KEYS, "score"), PAIR_KEYS, "left"
    )
    return scored.select("review_id", "same_place", "score")


def count_verdicts(reviews: DataFrame) -> DataFrame:
    """Count the ``yes`` and ``no`` verdicts for each reviewed id pair, where ``a`` <= ``b``."""
    verdict = F.col("same_place")
    counts = F.count_if(verdict).alias("yes"), F.count_if(~verdict).alias("no")
    return _with_pair_keys(reviews).groupBy(*PAIR_KEYS).agg(*counts)


def with_match_evidence(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Add the ``evidence`` feature array, keeping only pairs with both ids in ``history``.

    Each feature ranges from -1 (the listings disagree) through 0 (unknown) to 1 (they agree).
    """
    pairs = staged(pairs)
    profiles = staged(
        build_match_profiles(
            history, pairs.select(F.explode(F.array(*PAIR_KEYS)).alias("id"))
        )
    )
    enriched = lookup_join(pairs, profiles.toDF("a", "left"), ["a"])
    enriched = lookup_join(enriched, profiles.toDF("b", "right"), ["b"])
    evidence = [
        F.coalesce(2 * feature.cast("double") - 1, F.lit(0.0))
        for feature in _similarity_features()
    ]
    return staged(enriched.select(*pairs.columns, F.array(*evidence).alias("evidence")))


def fit_match_model(labeled_pairs: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression on pairs with ``evidence`` and their ``yes`` and ``no`` counts.

    Two synthetic pairs, one agreeing on every feature and one on none, act as a prior. This
    keeps the model stable when there are few labels or only one class.
    """
    weight = F.col("yes") + F.col("no")
    examples = labeled_pairs.filter(weight > 0).select(
        "evidence", (F.col("yes") / weight).alias("label"), weight.alias("weight")
    )
    prior = labeled_pairs.sparkSession.range(0, 2, 1, 1).select(
        F.array_repeat(2.0 * F.col("id") - 1, _NUM_MATCH_FEATURES), "id", F.lit(1)
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=0.05, maxIter=8, tol=1e-2, weightCol="weight"
    )
    return estimator.fit(_with_features(examples.union(prior)))


def get_match_weights(model: GeneralizedLinearRegressionModel) -> MatchWeights:
    weights = map(float, model.coefficients)
    feature_groups = FUZZY_MATCH_FIELDS, EXACT_MATCH_FIELDS, _DISTANCE_HALF_LIVES_KM
    return MatchWeights(
        model.intercept, *(dict(zip(names, weights)) for names in feature_groups)
    )


def with_match_score(
    pairs: DataFrame, model: GeneralizedLinearRegressionModel
) -> DataFrame:
    """Add ``score``, the match probability predicted from each pair's ``evidence``."""
    scored = model.transform(_with_features(pairs))
    return scored.select(*pairs.columns, F.round("prediction", 9).alias("score"))


def _with_tokens(listings: DataFrame) -> DataFrame:
    def to_bigram(word: Column, index: Column) -> Column:
        return F.concat(word, F.lit(" "), F.get("words", index + 1))

    name = F.lower(F.coalesce("name", F.lit("")))
    words = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}\p{N}&]+"), 0)
    presence_tokens = [
        F.when(F.isnull(field), f"no:{field}").otherwise(f"has:{field}")
        for field in ("street", "phone", "website_url")
    ]
    tokens = F.concat(
        "words", F.transform("words", to_bigram), F.array(*presence_tokens)
    )
    return listings.withColumn("words", words).withColumn(
        "tokens", F.array_distinct(F.array_compact(tokens))
    )


def _fit_and_predict_types(training: DataFrame, held_out: DataFrame) -> DataFrame:
    distinct_types = training.select("known_type").dropna().distinct()
    types = [row[0] for row in distinct_types.orderBy("known_type").take(MAX_TYPES + 1)]
    if len(types) > MAX_TYPES:
        raise ValueError(f"There are more than {MAX_TYPES} different types to learn")
    type_names = F.lit(types).cast("array<string>")
    if types:
        label = F.array_position(type_names, F.col("known_type")) - 1
        model = NaiveBayes(smoothing=0.1).fit(
            training.withColumn("label", label).filter(label >= 0)
        )
        confidence = F.array_max(vector_to_array(F.col("probability")))
        held_out = model.transform(held_out).withColumn("confidence", confidence)
    else:
        held_out = held_out.withColumns(
            {"prediction": F.lit(0), "confidence": F.lit(None)}
        )
    return held_out.select(
        "id",
        "known_type",
        F.get(type_names, F.col("prediction").cast("int")).alias("predicted_type"),
        F.round(F.col("confidence").cast("double"), 9).alias("confidence"),
    )


def build_match_profiles(history: DataFrame, ids: DataFrame) -> DataFrame:
    """Build a normalized match ``profile`` from each id's latest row, breaking ties by lowest values."""
    text_columns = ["name", "street", "city", "postal_code"]
    columns = [*text_columns, "phone", "website_url", *COORDINATE_COLUMNS]
    order_by = [F.desc(PROCESS_DATE), *map(F.asc_nulls_last, columns)]
    rows = history.dropna(subset="id").select("id", PROCESS_DATE, *columns)
    latest = top_n_per_group(rows, ["id"], order_by, 1).join(ids, "id", "semi")
    normalized = {
        name: F.lower(text.normalize_whitespace(text.normalize_nfc(F.col(name))))
        for name in text_columns
    }
    has_valid_position = is_valid_position(*map(F.col, COORDINATE_COLUMNS))
    profile = F.struct(
        *[text.null_if_empty(F.col(name)).alias(name) for name in text_columns],
        text.phone_key("phone").alias("phone"),
        text.extract_host("website_url").alias("host"),
        *[
            F.when(has_valid_position, F.col(name)).alias(name)
            for name in COORDINATE_COLUMNS
        ],
    )
    return latest.withColumns(normalized).select("id", profile.alias("profile"))


def _similarity_features() -> list[Column]:
    left, right = F.col("left"), F.col("right")
    distance_km = haversine_km(
        left.latitude, left.longitude, right.latitude, right.longitude
    )
    return [
        *[
            text.trigram_similarity(left[name], right[name])
            for name in FUZZY_MATCH_FIELDS
        ],
        *[left[name] == right[name] for name in EXACT_MATCH_FIELDS],
        *[
            F.pow(0.5, distance_km / half_life_km)
            for half_life_km in _DISTANCE_HALF_LIVES_KM
        ],
    ]


def _with_features(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("features", array_to_vector(F.col("evidence")))


def _with_pair_keys(reviews: DataFrame) -> DataFrame:
    id_columns = "left_id", "right_id"
    return reviews.withColumns(
        {"a": F.least(*id_columns), "b": F.greatest(*id_columns)}
    )


def _fold(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(NUM_FOLDS))


def _predict_out_of_fold(
    df: DataFrame, fit_predict: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Run ``fit_predict(training, held_out)`` for all folds concurrently and union the results."""

    def predict_fold(fold: int) -> DataFrame:
        return fit_predict(
            df.filter(F.col("fold") != fold), df.filter(F.col("fold") == fold)
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(df.sparkSession, range(NUM_FOLDS), predict_fold),
    )
