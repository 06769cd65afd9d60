"""Resample sources to target weights using capped water-filling.

The budget is allocated to sources in proportion to their weights. A source that would need more
than ``max_epochs`` epochs is capped, and the excess is redistributed by weight until no source
exceeds its cap. Each target is then met with full epochs over the source's documents, plus a
seeded sample for the fractional remainder.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.columns import named
from snaplake.llm.frames import get_unused_column_name, join_results
from snaplake.operators.skew import MAX_HOT_KEYS
from snaplake.sources.files import staged, staging

# Each source's documents are hashed into this many buckets, which are sampled in order. This
# bounds the number of rows a source contributes to a single task, regardless of its size.
_NUM_BUCKETS = 4096


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the document's ``copies``.

    The budget is ``budget_share`` times the total size, and ``weights`` has the columns ``source``
    and ``weight``. A source's sampled size is within half a bucket of its target: half a document
    for a small source, about 0.01% of a large one. If the budget exceeds the combined caps, every
    weighted source is repeated ``max_epochs`` times. The result depends on the seed but not on row
    order or partitioning.

    A null source is treated as its own source. Null or negative sizes and weights count as 0, as
    do missing weights, and multiple weights for a source are summed. Rows with the same id,
    including null, are sampled together. A source of size 0 gets no copies, and empty input gives
    empty output.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    join_key = F.struct(named(source_col).alias("source"))
    size = F.greatest(size.cast("long"), F.lit(0))
    bucket = F.pmod(F.xxhash64(F.lit(seed), named(id_col)), F.lit(_NUM_BUCKETS))

    with staging(docs.sparkSession) as stage:
        buckets = docs.groupBy(join_key.alias("key"), bucket.alias("lot")).agg(
            F.sum(size).alias("lot_size")
        )
        buckets = stage(buckets)
        source_weights = weights.groupBy(F.struct("source").alias("key")).agg(
            F.sum(F.greatest(F.col("weight").cast("double"), F.lit(0.0))).alias(
                "weight"
            )
        )
        source_sizes = buckets.groupBy("key").agg(
            F.sum("lot_size").alias("source_size")
        )
        sources = stage(
            source_sizes.join(source_weights, "key", "left").fillna(0.0, "weight")
        )
        plan = staged(
            _compute_repetitions(
                buckets, _allocate_targets(sources, budget_share, max_epochs)
            )
        )

    size_col = get_unused_column_name(docs, "_size")
    can_broadcast = plan.count() <= MAX_HOT_KEYS
    return join_results(
        docs.withColumn(size_col, size),
        join_key,
        F.broadcast(plan) if can_broadcast else plan,
        lambda source: {
            "size": F.col(size_col),
            "source_size": source["source_size"],
            "target": source["target"],
            "copies": source["epochs"] + (bucket <= source["last_lot"]).cast("long"),
        },
        skewed=not can_broadcast,
    ).drop(size_col)


def mix(docs: DataFrame, weights: DataFrame, size: Column, **kwargs) -> DataFrame:
    """Replicate each row according to :func:`plan_mixture`, adding a 1-based ``epoch``.

    Duplicate rows are counted separately and get the same number of copies. Rows are never split
    or truncated.
    """
    sampled = plan_mixture(docs, weights, size, **kwargs).filter(F.col("copies") > 0)
    return sampled.withColumn("epoch", F.explode(F.sequence(F.lit(1), "copies")))


def _allocate_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target``. Each iteration caps at least one more source and collects only aggregates."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= level * weight
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, level * weight))
        level = max(level, (budget_share * total_size - capped_size) / uncapped_weight)
        prev_n_capped = n_capped


def _compute_repetitions(buckets: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's full ``epochs`` and ``last_lot``, the partial epoch's last bucket."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    cumulative_size = F.sum("lot_size").over(Window.partitionBy("key").orderBy("lot"))
    midpoints = buckets.withColumn("middle", cumulative_size - F.col("lot_size") / 2)
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    last_bucket = F.max(F.when(F.col("middle") < remainder, F.col("lot")).otherwise(-1))
    return (
        midpoints.join(targets.withColumn("epochs", epochs), "key")
        .groupBy("key", "source_size", "target", "epochs")
        .agg(last_bucket.alias("last_lot"))
    )
