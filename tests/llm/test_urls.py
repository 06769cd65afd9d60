import random
import re

import pytest
from pyspark.sql import functions as F

from snaplake.llm.urls import apply_url_rules
from snaplake.sources import files
from snaplake.sources.inputs import create_small_df
from tests.llm.corpus import ascii_lower, sort_rows, settings

RULE_SCHEMA = "verdict string, host string, path string"
# All URLs are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "a.org/x",
    "://",
    "HTTP://A.Org/A",
    "http://a.org",
    "http://a.org?/a",
    "http://a.org#/a",
    "http://ba.org/a",
    "http://a.org:80/a",
    "http://a.org./a",
    "http://.a.org/a",
    "http://É.a.org/a\n\U0010ffff",
    "x?u=http://a.org/a://b",
    "http://" + "a." * 5000 + "org/" + "a" * 50_000,
]


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return url, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


@pytest.mark.parametrize("broadcast_limit", ["10MB", -1])
def test_nested_rules_match_brute_force_across_many_ranges(spark, broadcast_limit):
    rng = random.Random(0)

    def random_host() -> str:
        labels = rng.choices(["a", "b", "ab"], k=rng.randrange(3))
        return ".".join([*labels, rng.choice(["org", "com"])])

    def random_path(max_length: int) -> str:
        return "/" + "".join(rng.choices("ab/é", k=rng.randrange(max_length)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path(5))
        for _ in range(150)
    ]
    rules += [("block", "b.com", ""), ("allow", "b.com", "")]
    urls = [
        f"https://{random_host()}{random_path(7)}?q=/" for _ in range(1500)
    ] + EDGE_CASE_URLS * 2
    no_coalesce_conf = {"adaptive.coalescePartitions.enabled": False}
    with settings(
        spark, autoBroadcastJoinThreshold=broadcast_limit, **no_coalesce_conf
    ):
        pages_df = create_small_df(spark, zip(urls), "url string")
        actual = apply_url_rules(
            pages_df, create_small_df(spark, rules, RULE_SCHEMA)
        ).collect()
    assert sort_rows(actual) == sort_rows(reference_verdict(url, rules) for url in urls)


def test_handles_incomplete_rules_and_applies_default_verdict(spark):
    pages_df = create_small_df(
        spark, [("http://a.org/x",), ("http://b.org/x",), (None,)], "url string"
    )
    rules = [
        ("allow", "A.org", None),
        ("allow", None, "/"),
        ("allow", "", ""),
        (None, "b.org", "/"),
    ]
    result_df = apply_url_rules(
        pages_df, create_small_df(spark, rules, RULE_SCHEMA), default="block"
    )
    assert sort_rows(result_df.select("host", "rule", "verdict").collect()) == [
        ("", None, "block"),
        ("a.org", "a.org", "allow"),
        ("b.org", None, "block"),
    ]
    assert {
        row.verdict
        for row in apply_url_rules(
            pages_df, create_small_df(spark, [], RULE_SCHEMA)
        ).collect()
    } == {"allow"}


def test_skewed_url_stays_distributed_across_partitions(spark):
    pages_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "IF(id = 7, 'http://a.org/', NULL) AS url"
    )
    with settings(spark, autoBroadcastJoinThreshold=-1):
        result_df = apply_url_rules(
            pages_df, create_small_df(spark, [("block", "org", "/")], RULE_SCHEMA)
        )
        verdict_partitions = (
            result_df.selectExpr("verdict", "spark_partition_id()").distinct().collect()
        )
    assert sorted(verdict for verdict, _ in verdict_partitions) == ["allow"] * 6 + [
        "block"
    ]


def test_nested_rules_for_single_host_are_distributed_across_tasks(spark, monkeypatch):
    largest_task_shares = []
    original_copied = files._copied

    def record_largest_task_share(df, folder):
        copied_df = original_copied(df, folder)
        row_counts = [
            count
            for _, count in copied_df.groupBy(F.col("_metadata.file_name"))
            .count()
            .collect()
        ]
        if sum(row_counts) >= len(rules):
            largest_task_shares.append(max(row_counts) / sum(row_counts))
        return copied_df

    monkeypatch.setattr(files, "_copied", record_largest_task_share)
    rules = [
        ("block" if n % 2 else "allow", "a.org", f"/{n:b}") for n in range(1, 9000, 3)
    ]
    urls = [f"http://a.org/{n:b}" for n in range(0, 20_000, 67)]
    with settings(spark, **{"adaptive.coalescePartitions.enabled": False}):
        pages_df = create_small_df(spark, zip(urls), "url string")
        actual = apply_url_rules(
            pages_df, create_small_df(spark, rules, RULE_SCHEMA)
        ).collect()
    assert sort_rows(actual) == sort_rows(reference_verdict(url, rules) for url in urls)
    assert max(largest_task_shares) < 0.3
