"""Streaming jobs that consume raw lines and Silver rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, DateType, StructType

from snaplake.collection import BREWERIES, Collection
from snaplake.functions import json
from snaplake.functions.dates import to_process_date
from snaplake.operators.counts import count_by
from snaplake.operators.lines import LINE_KEYS
from snaplake.operators.records import is_corrupt, records
from snaplake.operators.snapshots import PROCESS_DATE, distinct_dates, flag_latest
from snaplake.plans.gold import gold_table, sort_for_report
from snaplake.sources.dated import DatedTable
from snaplake.sources.state import MergeOnReadTable


@dataclass(frozen=True)
class SilverAppender:
    """Appends records parsed from raw lines to Silver, and quarantines corrupt lines.

    Both outputs are Spark file sinks, whose commit logs provide exactly-once semantics to
    readers of the root path. Use root paths that no batch job writes to.
    """

    spark: SparkSession
    root: str
    quarantine: str
    collection: Collection = BREWERIES

    def writers(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        lines = lines.select(*LINE_KEYS, "line")
        silver_df = records(lines, self.collection.schema)
        silver_df = silver_df.withColumn(
            PROCESS_DATE, to_process_date("extract_date")
        ).drop("extract_date")
        corrupt_df = lines.filter(
            is_corrupt(json.page(F.col("line"), json.build_string_schema([])))
        )

        def build_writer(
            df: DataFrame, root: str, date_column: str
        ) -> DataStreamWriter:
            return (
                df.writeStream.format("parquet")
                .partitionBy(date_column)
                .option("path", root)
            )

        return {
            "silver": build_writer(silver_df, self.root, PROCESS_DATE),
            "quarantine": build_writer(corrupt_df, self.quarantine, "extract_date"),
        }

    def read(self) -> DataFrame:
        lineage_schema = StructType.fromDDL("feed_id bigint, line_no bigint, pos int")
        schema = StructType([*lineage_schema, *self.collection.schema])
        return DatedTable(self.spark, self.root, PROCESS_DATE, schema).read()


@dataclass(frozen=True)
class GoldUpdater:
    """Incrementally updates each snapshot's Gold counts as its rows arrive.

    Spark's state store holds the running counts, and each micro-batch overwrites the date
    partitions whose counts changed.
    """

    spark: SparkSession
    root: str
    collection: Collection = BREWERIES

    def writers(self, silver_df: DataFrame) -> dict[str, DataStreamWriter]:
        counts = count_by(silver_df, [PROCESS_DATE, *self.collection.count_by])
        writer = counts.writeStream.outputMode("update")
        return {"gold": writer.foreachBatch(lambda batch, _: self.apply(batch))}

    def apply(self, counts: DataFrame) -> None:
        keys = self.collection.count_by
        gold = gold_table(counts.sparkSession, self.root, self.collection)
        counts.persist()
        try:
            # Counts never decrease, so the max of the stored and incoming values is the latest.
            dates = distinct_dates(counts)
            combined_df = gold.read(dates).unionByName(counts)
            merged_df = combined_df.groupBy(PROCESS_DATE, *keys).agg(
                F.max("count").alias("count")
            )
            gold.replace(sort_for_report(merged_df, keys), dates)
        finally:
            counts.unpersist()

    def read(self) -> DataFrame:
        return flag_latest(gold_table(self.spark, self.root, self.collection).read())


@dataclass(frozen=True)
class ListingRegistry:
    """Tracks every id in the raw pages, with its extract dates and latest field values."""

    spark: SparkSession
    root: str
    fields: tuple[str, ...] = ("name", "brewery_type", "country")
    key: str = "id"

    def writers(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "registry": lines.writeStream.foreachBatch(
                lambda batch, _: self.apply(batch)
            )
        }

    def apply(self, lines: DataFrame) -> None:
        records_df = records(
            lines, json.build_string_schema([self.key, *self.fields])
        ).dropna(subset=self.key)
        updates_df = records_df.select(
            self.key,
            F.array("extract_date").alias("extracts"),
            F.struct(*LINE_KEYS, "pos", *self.fields).alias("last"),
        )
        self._table.add(updates_df)

    def read(self) -> DataFrame:
        return self._table.read().select(
            self.key,
            F.array_min("extracts").alias("first_extract"),
            F.array_max("extracts").alias("last_extract"),
            F.size("extracts").cast("long").alias("extract_count"),
            *[f"last.{name}" for name in self.fields],
        )

    def _fold(self, updates_df: DataFrame) -> DataFrame:
        extract_dates = F.sort_array(
            F.array_distinct(F.flatten(F.collect_set("extracts")))
        )
        return updates_df.groupBy(self.key).agg(
            extract_dates.alias("extracts"), F.max("last").alias("last")
        )

    @property
    def _table(self) -> MergeOnReadTable:
        lineage_schema = StructType.fromDDL(
            "extract_date date, feed_id bigint, line_no bigint, pos int"
        )
        last_record_schema = StructType(
            [*lineage_schema, *json.build_string_schema(self.fields)]
        )
        schema = json.build_string_schema([self.key]).add(
            "extracts", ArrayType(DateType())
        )
        return MergeOnReadTable(
            self.spark, self.root, schema.add("last", last_record_schema), self._fold
        )
