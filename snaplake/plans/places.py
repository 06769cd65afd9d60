"""Entity resolution: merge a snapshot's duplicate listings into places."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.collection import BREWERIES
from snaplake.functions.geo import COORDINATE_COLUMNS
from snaplake.functions.text import match_key, phone_key
from snaplake.operators import counts, learning, snapshots
from snaplake.operators.blocking import generate_candidate_pairs
from snaplake.operators.components import assign_clusters
from snaplake.operators.learning import PAIR_KEYS
from snaplake.operators.quality import clean_listings
from snaplake.operators.skew import lookup_join
from snaplake.operators.snapshots import PROCESS_DATE
from snaplake.plans.gold import write_gold
from snaplake.sources.dated import DatedTable
from snaplake.sources.files import staged

_MATCH_COLUMNS = (
    "name",
    "street",
    "city",
    "postal_code",
    "phone",
    "website_url",
    *COORDINATE_COLUMNS,
)


def resolve_places(
    listings_df: DataFrame, reviews_df: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Cluster the ids of cleaned listings that refer to the same place.

    Candidate pairs are blocked on phone number, address, name and city, website or coordinates,
    then scored by a model trained on the reviewed pairs. For a reviewed pair, the majority
    verdict overrides the model.

    Exact duplicates are scored once, and candidates that cannot reach ``min_score`` are never
    generated, so neither heavy duplication nor a large business chain makes the cost quadratic.
    """
    blocking_keys = [
        phone_key("phone"),
        match_key("street", "city"),
        match_key("name", "city"),
        match_key("website_url"),
        match_key(*[F.round(name, 4).cast("string") for name in COORDINATE_COLUMNS]),
    ]
    verdicts_df = staged(learning.count_verdicts(reviews_df))
    model = learning.fit_match_model(
        learning.with_match_evidence(verdicts_df, listings_df)
    )
    duplicates_df = _find_redundant_duplicates(listings_df, verdicts_df)
    candidates_df = generate_candidate_pairs(
        listings_df.join(duplicates_df, "id", "anti"), blocking_keys, model, min_score
    )
    pairs_df = candidates_df.withColumn("is_candidate", F.lit(True)).join(
        verdicts_df, PAIR_KEYS, "full"
    )
    scored_df = learning.with_match_score(
        learning.with_match_evidence(pairs_df.fillna(0), listings_df), model
    )
    yes_votes, no_votes = F.col("yes"), F.col("no")
    is_predicted_match = F.col("is_candidate") & (F.col("score") >= min_score)
    edges_df = staged(
        scored_df.filter(
            (yes_votes > no_votes) | ((yes_votes == no_votes) & is_predicted_match)
        ).select(*PAIR_KEYS)
    )

    # Add the skipped duplicates back: they would match whatever the first in their group matches.
    matched_ids_df = edges_df.select(
        F.explode(F.array(*PAIR_KEYS)).alias("first")
    ).distinct()
    edges_df = edges_df.union(
        lookup_join(duplicates_df, matched_ids_df, ["first"]).select("first", "id")
    )
    return assign_clusters(
        listings_df.select("id", F.col("id").alias("node")), edges_df
    )


def build_golden_records(listings_df: DataFrame, places_df: DataFrame) -> DataFrame:
    """Return each place's most complete listing, with nulls filled from the next most complete."""
    value_columns = [name for name in BREWERIES.fields if name != "id"]
    clustered_df = listings_df.join(places_df, "id").withColumn(
        "place_id", F.col("cluster_id")
    )
    is_singleton = F.col("cluster_size") == 1
    null_count = sum(F.isnull(name).cast("int") for name in value_columns)
    best_values = [
        F.min_by(name, F.when(F.isnotnull(name), F.col("rank"))).alias(name)
        for name in value_columns
    ]
    merged_df = (
        clustered_df.filter(~is_singleton)
        .withColumn("rank", F.concat(F.lpad(null_count.cast("string"), 3, "0"), "id"))
        .groupBy("place_id", PROCESS_DATE)
        .agg(F.count("*").alias("listing_count"), *best_values)
    )
    singletons_df = clustered_df.filter(is_singleton).withColumnRenamed(
        "cluster_size", "listing_count"
    )
    output_columns = ["place_id", "listing_count", *value_columns, PROCESS_DATE]
    return singletons_df.select(*output_columns).union(
        merged_df.select(*output_columns)
    )


def publish_places(
    snapshot_df: DataFrame,
    reviews_df: DataFrame,
    destination: str,
    gold_destination: str,
) -> tuple[DatedTable, DatedTable]:
    """Write a snapshot's resolved places and a Gold table that counts places, not listings."""
    deduplicated_df = snapshots.deduplicate_by_id(snapshot_df, BREWERIES.fields)
    listings_df = staged(clean_listings(deduplicated_df, untouched=["id"]))
    golden_records_df = build_golden_records(
        listings_df, resolve_places(listings_df, reviews_df)
    )
    dates = snapshots.distinct_dates(listings_df)
    places_table = DatedTable(
        snapshot_df.sparkSession, destination, PROCESS_DATE, golden_records_df.schema
    )
    places_table.replace(golden_records_df, dates)
    group_keys = BREWERIES.count_by
    gold_df = counts.count_by(places_table.read(dates), [*group_keys, PROCESS_DATE])
    return places_table, write_gold(gold_df, gold_destination, group_keys, dates)


def _find_redundant_duplicates(
    listings_df: DataFrame, verdicts_df: DataFrame
) -> DataFrame:
    """Return each ``id`` in a group of exact duplicates other than its ``first`` and ``last``.

    Those two represent the group, and scoring them shows whether its members match each other.
    Reviewed listings are never grouped.
    """
    reviewed_ids_df = verdicts_df.select(
        F.explode(F.array(*PAIR_KEYS)).alias("id")
    ).distinct()
    row_hash = F.unhex(F.sha2(F.to_json(F.struct(*_MATCH_COLUMNS)), 256)).alias("entry")
    hashes_df = staged(
        listings_df.select("id", row_hash).join(reviewed_ids_df, "id", "anti")
    )
    id_bounds_df = hashes_df.groupBy("entry").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    duplicates_df = lookup_join(
        hashes_df, id_bounds_df.filter(F.col("first") < F.col("last")), ["entry"]
    )
    return staged(
        duplicates_df.filter(~F.col("id").isin(F.col("first"), F.col("last")))
    )
