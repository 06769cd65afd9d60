"""Build a training mix from raw documents in five stages, each materialized as a Parquet table.

Each stage consumes the output of the previous one. All but the last preserve their input columns,
and empty input produces empty output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm import decontamination, language, mixing, simhash, substrings
from snaplake.llm.queries import build_cyclic_weights
from snaplake.llm.words import word_count
from snaplake.sources.files import scratch_scope, staged, staging
from snaplake.sources.inputs import read_table

MIN_LANGUAGE_SCORE = 0.65
MIN_LANGUAGE_FIT = 0.25

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a low-confidence language prediction or a poor fit to every language.

    This removes null texts, texts without letters, random letters and unknown scripts. The model
    is trained on ``lang``, and unlabelled documents get the predicted label. If no document is
    labelled, a warning is logged, the corpus is treated as one language and ``lang`` stays null.
    Duplicate rows are kept or dropped together.
    """
    model = language.train_language_model(docs)
    label = F.coalesce("row.lang", "lang_pred")
    if not model.languages:
        log.warning(
            "No text has a language label; keeping those that resemble the corpus"
        )
        model = language.train_language_model(
            docs.withColumn("lang", F.lit("unlabelled"))
        )
        label = F.col("row.lang")
    predictions_df = language.identify_language(_pack_rows(docs), model)
    is_known = (F.col("lang_score") >= MIN_LANGUAGE_SCORE) & (
        F.col("lang_fit") >= MIN_LANGUAGE_FIT
    )
    return _unpack_rows(predictions_df.filter(is_known), lang=label)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id.

    Texts without words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 35 words, and drop documents that lose all their words.

    Other documents, including null and empty ones, are unchanged. Duplicate rows count as repeats
    of each other.
    """
    deduped_df = substrings.remove_repeats(_pack_rows(docs), min_words=35)
    is_unchanged = F.col("n_removed") == 0
    remaining_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    return _unpack_rows(remaining_df, n_chars=n_chars)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark_df, window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row each time a document is sampled, up to three, numbered by ``epoch``.

    The word budget is the input's total word count. A null source is treated as its own source,
    and a null text has zero words. Duplicate rows each count and are sampled equally often.
    """
    mixed_df = mixing.mix(
        _pack_rows(docs),
        build_cyclic_weights(docs),
        word_count(F.col("text")),
        max_epochs=3,
    )
    return _unpack_rows(mixed_df, epoch=F.col("epoch"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` and ``benchmark`` tables in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    with staging(spark) as materialize:
        for _, run_stage in STAGES[:-1]:
            with scratch_scope():
                docs = materialize(run_stage(spark, docs, sf_dir))
        return staged(STAGES[-1][1](spark, docs, sf_dir))


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns and nest the original row in a ``row`` struct.

    Nesting avoids column name collisions. The nested text is blanked.
    """
    return docs.select(
        "doc_id",
        "text",
        "source",
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )


def _unpack_rows(packed_df: DataFrame, **overrides) -> DataFrame:
    row = F.col("row").withField("text", F.col("text"))
    for name, value in overrides.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")
