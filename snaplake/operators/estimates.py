"""Approximate aggregations using bounded-size sketches, and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.functions.dates import week_start
from snaplake.operators.pagination import REQUEST_KEYS
from snaplake.operators.ranking import top_n_per_group
from snaplake.operators.skew import force_repartition
from snaplake.operators.snapshots import PROCESS_DATE
from snaplake.sources.files import staged

# Sketches keep 2 ** 14 entries, for a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# A frequent-items sketch of this size has a count error below 0.1% of the rows.
_MAX_ITEMS_TRACKED = 4000
_DAYS_PER_BLOCK = 16


def build_id_sketches(history: DataFrame, group_col: str = "country") -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the ids for each snapshot and group."""
    sketch = F.hll_sketch_agg(F.xxhash64("id"), _HLL_LG_CONFIG_K).alias("sketch")
    return history.dropna(subset="id").groupBy(PROCESS_DATE, group_col).agg(sketch)


def estimate_weekly_distinct_ids(
    sketches: DataFrame, group_col: str = "country"
) -> DataFrame:
    """Estimate distinct ids per group and week. Rows with a null ``week_start`` are all-time totals."""
    return (
        sketches.withColumn("week_start", week_start(PROCESS_DATE))
        .groupingSets([[group_col, "week_start"], [group_col]], group_col, "week_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("id_estimate"))
    )


def estimate_snapshot_overlap(history: DataFrame) -> DataFrame:
    """Estimate the Jaccard ``overlap`` of ids for every pair of snapshots using theta sketches.

    Intersection and differences are estimated from the same sample of hashes, so the ratio
    stays between 0 and 1 and is exactly 1 for equal sets. Sketches are shuffled in blocks of
    days, and each pair of blocks is compared in a separate task.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("id"), _HLL_LG_CONFIG_K)
    sketches = (
        history.dropna(subset="id").groupBy(PROCESS_DATE).agg(sketch.alias("ids"))
    )
    block = F.floor(F.unix_date(PROCESS_DATE) / _DAYS_PER_BLOCK).alias("block")
    blocks = staged(
        sketches.groupBy(block).agg(F.collect_list(F.struct("*")).alias("days"))
    )
    block_ids = blocks.agg(F.collect_list("block")).scalar()
    block_pairs = blocks.select(
        F.col("block").alias("later"), block_ids.alias("numbers")
    )
    block_pairs = block_pairs.select(
        "later", F.explode("numbers").alias("earlier")
    ).filter("earlier <= later")
    block_pairs = block_pairs.join(blocks.toDF("earlier", "days_a"), "earlier")
    block_pairs = force_repartition(
        block_pairs.join(blocks.toDF("later", "days_b"), "later"), "earlier", "later"
    )
    date_pairs = block_pairs.select("days_b", F.inline("days_a").alias("date_a", "a"))
    date_pairs = date_pairs.select(
        "date_a", "a", F.inline("days_b").alias("date_b", "b")
    )
    shared, only_a, only_b = (
        F.theta_sketch_estimate(subset_sketch)
        for subset_sketch in (
            F.theta_intersection("a", "b"),
            F.theta_difference("a", "b"),
            F.theta_difference("b", "a"),
        )
    )
    return date_pairs.filter(F.col("date_a") < F.col("date_b")).select(
        "date_a", "date_b", (shared / (shared + only_a + only_b)).alias("overlap")
    )


def estimate_latency_quantiles(
    responses: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate response time percentiles per extract date, with a rank error of at most 0.01%."""
    requests = responses.select(*REQUEST_KEYS, "elapsed_ms").dropna().distinct()
    quantiles = [percentile / 100 for percentile in percentiles]
    daily_stats = requests.groupBy("extract_date").agg(
        F.count("*").alias("requests"),
        F.percentile_approx("elapsed_ms", quantiles).alias("times"),
    )
    return daily_stats.select(
        "*", F.posexplode("times").alias("index", "elapsed_ms")
    ).select(
        "extract_date",
        F.get(F.lit(list(percentiles)), F.col("index")).alias("percentile"),
        "requests",
        "elapsed_ms",
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Find each column's non-null values with an estimated frequency >= ``min_share``, in one pass."""
    k = int(1 / min_share) + 2
    if 10 * k > _MAX_ITEMS_TRACKED:
        raise ValueError(
            f"A share of {min_share} is too small to be estimated reliably"
        )
    top_k_args = F.lit(k), F.lit(_MAX_ITEMS_TRACKED)
    top_k_aggs = [
        F.call_function("approx_top_k", F.col(name), *top_k_args).alias(name)
        for name in columns
    ]
    return (
        df.agg(F.count("*").alias("_rows"), *top_k_aggs)
        .unpivot("_rows", list(columns), "column_name", "top")
        .select("_rows", "column_name", F.inline("top").alias("value", "row_estimate"))
        .filter(
            F.col("value").isNotNull()
            & (F.col("row_estimate") >= min_share * F.col("_rows"))
        )
        .drop("_rows")
    )


def stratified_sample(
    snapshot: DataFrame,
    stratum_col: str = "country",
    sample_size: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``sample_size`` ids per stratum deterministically, taking the lowest hashes."""
    ids = snapshot.dropna(subset="id").select(stratum_col, "id").distinct()
    stratum_sizes = ids.groupBy(F.col(stratum_col).alias("_stratum")).agg(
        F.count("*").alias("stratum_size")
    )
    hashed_ids = ids.withColumn("_lot", F.xxhash64("id", stratum_col, F.lit(seed)))
    sampled = top_n_per_group(
        hashed_ids, [stratum_col], [F.asc("_lot"), F.asc("id")], sample_size
    )
    return sampled.join(
        stratum_sizes, F.col(stratum_col).eqNullSafe(F.col("_stratum"))
    ).select(stratum_col, "id", "stratum_size")
