"""Utilities for running streaming jobs and replaying stored tables through them."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from snaplake.sources import files


class StreamingJob(Protocol):
    """Common interface for the streaming jobs in this package."""

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, with no checkpoint or trigger configured."""

    def read(self) -> DataFrame:
        """Read the job's stored output."""


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: StructType, **options
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(input_dir)


def run_available_now(
    job: StreamingJob, streams: Sequence[DataFrame], checkpoint_dir: str
) -> None:
    """Start the job from its checkpoint, process all available data, and stop."""
    queries = []
    try:
        for name, writer in job.writers(*streams).items():
            writer = writer.option("checkpointLocation", f"{checkpoint_dir}/{name}")
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay_tables(
    job: StreamingJob, *tables: DataFrame, num_batches: int = 3
) -> DataFrame:
    """Stream entire tables through a job and return its stored output.

    Rows are randomly split into batches, so they arrive out of order and duplicates can land in
    different batches. The job is stopped after each batch and restarted for the next.
    """
    spark = tables[0].sparkSession
    scratch_dir = files.scratch_folder(spark, "replay")
    streams = []
    for index, table in enumerate(tables):
        batched_df = table.withColumn("delivery", F.floor(F.rand(index) * num_batches))
        batched_df.write.partitionBy("delivery").parquet(
            f"{scratch_dir}/waiting/{index}"
        )
        files.make_folder(spark, f"{scratch_dir}/inbox/{index}")
        streams.append(
            read_file_stream(spark, f"{scratch_dir}/inbox/{index}", table.schema)
        )
    for batch_id in range(num_batches):
        for index in range(len(tables)):
            staged_path = f"{scratch_dir}/waiting/{index}/delivery={batch_id}"
            if files.exists(spark, staged_path):
                files.move(
                    spark, staged_path, f"{scratch_dir}/inbox/{index}/{batch_id}"
                )
        run_available_now(job, streams, f"{scratch_dir}/checkpoint")
    return job.read()
