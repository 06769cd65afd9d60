"""Predefined queries that run the corpus operators on a directory of Parquet tables.

Each query applies one operator to a full table and returns rows for every document, page or
vector, with text replaced by digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm import (
    decontamination,
    language,
    licenses,
    mixing,
    quality,
    simhash,
    substrings,
    toxicity,
    urls,
    vector_codes,
    vector_search,
    warc,
)
from snaplake.llm.words import word_count, extract_words
from snaplake.operators.ranking import with_position
from snaplake.operators.skew import lookup_join
from snaplake.sources.files import scratch_folder, staged
from snaplake.sources.inputs import read_table, create_small_df

URL_RULES = (
    (urls.ALLOW, "org", "/"),
    (urls.BLOCK, "example.org", "/es/"),
    (urls.BLOCK, "example.org", "/en/1"),
    (urls.ALLOW, "com", "/fr/"),
    (urls.BLOCK, "com", "/de/"),
)
TOXICITY_THRESHOLD = 0.3


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash of 4-word shingles, within a Hamming distance of 4."""
    clustered = simhash.near_duplicates(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clustered.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "component_size"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 35 words and hash each document's remaining text."""
    deduplicated = substrings.remove_repeats(
        _read_documents(spark, data_dir), min_words=35
    )
    digest = F.sha2(F.array_join(extract_words(F.col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, with duplicate payloads as revisit records, and read them back.

    ``error`` gives the reason a page could not be read back, and is null on success.
    """
    archive_dir = f"{scratch_folder(spark, 'warc')}/archives"
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    columns = [
        "record_id",
        "record_type",
        "refers_to",
        "error",
        F.col("page_id").try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    ]
    records = staged(warc.read_archives(spark, archive_dir, columns))
    is_orphan = (F.col("record_type") == "revisit") & F.isnull("original")
    return warc.resolve_revisits(records).select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        F.coalesce(
            "error", "original.error", F.when(is_orphan, "original missing")
        ).alias("error"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mixture capped at 3 epochs."""
    docs = _read_documents(spark, data_dir)
    plan = mixing.plan_mixture(
        docs, build_cyclic_weights(docs), word_count(F.col("text")), max_epochs=3
    )
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's matching rule and verdict under ``URL_RULES``, allowing by default."""
    rules = create_small_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    verdicts = urls.apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted to the training split's labels."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))
    score = F.col("toxicity")
    predicted = (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score"), predicted
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and their highest containment score."""
    scanned = licenses.scan_licenses(_read_documents(spark, data_dir))
    return scanned.select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_max("license_matches.containment").alias("containment"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted to the labelled training split."""
    docs = _read_documents(spark, data_dir)
    model = language.train_language_model(docs.filter(~_is_held_out()))
    predictions = language.identify_language(docs, model)
    score = F.col("lang_score").alias("score")
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", score
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarise the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark, window=10
    )
    item_ids = F.array_sort(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and ``kept`` flag after per-source boilerplate removal."""
    return quality.judge_quality(
        _read_documents(spark, data_dir), host_col="source"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_lines_removed",
        "n_words_left",
    )


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each valid embedding to 4 bytes, with the squared error per vector and per label."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = vector_codes.train_codebooks(
        vectors, parts=4, entries=256, rounds=4, scale=1024
    )
    encoded = vector_codes.encode_vectors(vectors, codebooks)
    # Wrap the label in a struct to make the join null-safe.
    encoded = staged(
        encoded.select("vec_id", "code", "error", F.struct("label").alias("label"))
    )
    label_errors = staged(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return lookup_join(encoded.dropna(subset="code"), label_errors, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = vector_search.build_index(vectors, scale=64)
    return vector_search.search_top_k(
        index, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to sources in code point order, nulls last."""
    sources = with_position(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    return sources.select("source", ((F.col("position") - 1) % 3 + 1).alias("weight"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    """Flag a deterministic 25% of documents as the holdout set, excluded from all training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
