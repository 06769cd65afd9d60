"""Jobs that publish cleaned or validated copies of snapshots to a separate location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.operators.quality import clean_listings, with_violations
from snaplake.operators.snapshots import PROCESS_DATE, distinct_dates
from snaplake.sources.dated import DatedTable


def publish_cleaned_snapshots(snapshots: DataFrame, destination: str) -> DatedTable:
    """Clean the snapshots and overwrite their date partitions, leaving other partitions unchanged."""
    table = DatedTable(
        snapshots.sparkSession, destination, PROCESS_DATE, snapshots.schema
    )
    table.replace(clean_listings(snapshots))
    return table


def quality_gate(history: DataFrame, destination: str) -> tuple[DatedTable, DatedTable]:
    """Split each snapshot into valid rows and quarantined rows, which keep their violations.

    The tables are stored under ``verdict=passed`` and ``verdict=quarantined`` so that one pass
    writes both. A single commit replaces every date of ``history`` in both tables.
    """
    spark = history.sparkSession
    dates = distinct_dates(history)
    validated = with_violations(history)
    passed_table, quarantine_table = (
        DatedTable(
            spark,
            f"{destination}/verdict={name}",
            schema=schema,
            commit_root=destination,
        )
        for name, schema in (
            ("passed", history.schema),
            ("quarantined", validated.schema),
        )
    )
    verdict = F.when(F.col("violations") == "", "passed").otherwise("quarantined")
    classified = validated.withColumn("verdict", verdict).dropna(subset=PROCESS_DATE)
    with passed_table.writing() as transaction:
        classified.write.partitionBy("verdict", PROCESS_DATE).parquet(
            transaction.new(destination)
        )
        passed_table.supersede(transaction, dates, validated.schema)
        quarantine_table.supersede(transaction, dates, validated.schema)
    return passed_table, quarantine_table
