"""URL allow/block rules, implemented as a sort-merge range join using only Spark expressions.

The sort key is the host with its labels reversed, followed by the path. All keys prefixed by a
rule's key form one interval, and any two such intervals are disjoint or nested. Interval
boundaries and URL keys are sorted together and processed with a sweep line; the rule on top of the
stack of open intervals is the longest prefix match. Each URL is looked up under its host and its
parent domains.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions.columns import named
from snaplake.llm.frames import join_results
from snaplake.llm.words import ascii_lower
from snaplake.sources.files import Stage, staged, staging

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Sentinel bytes that never occur in UTF-8: one terminates the host, the other sorts after any path.
_END_OF_HOST, _AFTER_ALL = b"\xfe", b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by the longer host and then in favor of blocking. If no rule matches, ``rule`` is
    null and the verdict is ``default``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is
    ASCII-lowercased; the path continues up to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``. Rules without a host or verdict are ignored, and a null path is treated as
    empty. Duplicate rows get the same result, and empty input produces empty output.
    """
    url = F.coalesce(named(url_col), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    url_key = F.struct(ascii_lower(host).alias("host"), path.alias("path"))

    with staging(pages.sparkSession) as stage:
        boundaries = stage(_build_rule_boundaries(rules, stage))
        depths = [
            row["labels"] for row in boundaries.select("labels").distinct().collect()
        ]
        probes = _build_probes(pages.select(url_key.alias("key")).distinct(), depths)
        matches = _match_probes_to_rules(
            boundaries.drop("labels"), stage(probes), stage
        )
        best_matches = staged(matches.groupBy("key").agg(F.max("top").alias("top")))

    return join_results(
        pages,
        url_key,
        best_matches,
        lambda result: {
            "host": url_key["host"],
            "path": url_key["path"],
            "rule": result["top"]["rule"],
            "verdict": F.coalesce(result["top"]["verdict"], F.lit(default)),
        },
        skewed=True,
    )


def _reverse_host_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _build_sort_key(reversed_labels: Column, path: Column) -> Column:
    domain = F.array_join(reversed_labels, ".").cast("binary")
    return F.concat(domain, F.lit(_END_OF_HOST), path.cast("binary"))


def _build_rule_boundaries(rules: DataFrame, stage: Stage) -> DataFrame:
    """Return each ``point`` where the stack of open rules changes, with the new ``top`` rule.

    The stack height is a running sum of pushes and pops. After a pop, the top is the rule most
    recently pushed at the new height. The stack is empty between hosts, so all rules are processed
    in one sweep, and the rules of a single host can span any number of tasks.
    """
    host, path = F.col("host"), F.col("path")
    normalized = rules.select(
        ascii_lower(host).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
        "verdict",
    )
    deduped = (
        normalized.filter((host != "") & F.col("verdict").isNotNull())
        .groupBy("host", "path")
        .agg(
            F.max_by("verdict", F.struct(F.col("verdict") == BLOCK, "verdict")).alias(
                "verdict"
            )
        )
    )
    rule_text = F.concat(host, path)
    rule = F.struct(
        F.length(rule_text).alias("length"),
        F.length(host).alias("host"),
        rule_text.alias("rule"),
        "verdict",
    )
    start = _build_sort_key(_reverse_host_labels(host), path)
    endpoints = F.array(
        F.struct(start.alias("point"), F.lit(1).alias("step")),
        F.struct(
            F.concat(start, F.lit(_AFTER_ALL)).alias("point"), F.lit(-1).alias("step")
        ),
    )
    num_labels = F.size(_reverse_host_labels(host))
    events = deduped.select(
        num_labels.alias("labels"), rule.alias("rule"), F.inline(endpoints)
    )
    events = _compute_running_aggregate(
        events.withColumn("height", F.col("step")), F.sum, "height", ["point"], stage
    )
    push = F.when(F.col("step") == 1, F.struct("height", "point", "rule"))
    events = _compute_running_aggregate(
        events.withColumn("push", push), F.max, "push", ["height", "point"], stage
    )
    return events.select("point", "labels", F.col("push.rule").alias("top"))


def _build_probes(url_keys: DataFrame, depths: list[int]) -> DataFrame:
    """Return a probe ``point`` for each host suffix with the same label count as a rule's host."""
    depth = F.explode(F.array(*map(F.lit, depths)).cast("array<int>"))
    with_labels = url_keys.withColumn("labels", _reverse_host_labels(F.col("key.host")))
    domains = with_labels.withColumn("depth", depth).filter(
        F.col("depth") <= F.size("labels")
    )
    point = _build_sort_key(F.slice("labels", 1, F.col("depth")), F.col("key.path"))
    return domains.select(point.alias("point"), "key")


def _match_probes_to_rules(
    boundaries: DataFrame, probes: DataFrame, stage: Stage
) -> DataFrame:
    """Return the ``top`` rule of the last preceding boundary for each probe inside an interval."""
    markers = boundaries.select("point", F.struct("point", "top").alias("mark"))
    points = markers.unionByName(probes, allowMissingColumns=True)
    forward_filled = _compute_running_aggregate(
        points, F.max, "mark", ["point", "key"], stage
    )
    return forward_filled.select("key", "mark.top").dropna()


def _compute_running_aggregate(
    df: DataFrame,
    agg_fn: Callable[[str], Column],
    value_col: str,
    order_cols: list[str],
    stage: Stage,
) -> DataFrame:
    """Replace ``value_col`` with its running ``agg_fn`` (sum or max), ordered by ``order_cols``.

    Rows are range-partitioned into similar sizes, even when the data is skewed toward one domain.
    Each partition is staged as a file and scanned by one task, which starts from the aggregate of
    all preceding partitions.
    """
    partitioned = stage(
        df.repartitionByRange(*order_cols).withColumn("range", F.spark_partition_id())
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_aggs = partitioned.groupBy("range").agg(
        agg_fn(value_col).alias(value_col)
    )
    initial_values = partition_aggs.select(
        "range", agg_fn(value_col).over(preceding_window).alias(value_col)
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.unionByName(initial_values, allowMissingColumns=True)
        .repartitionById(len(partitioned.inputFiles()) or 1, F.col("range"))
        .withColumn(value_col, agg_fn(value_col).over(running_window))
        .dropna(subset=order_cols[0])
        .drop("range")
    )
