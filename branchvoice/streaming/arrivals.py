"""Streaming sources that read new files from a folder or replay a stored table."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from branchvoice.schemas import Table
from branchvoice.session import new_scratch_dir
from branchvoice.sources.tables import read_table, table_path

FILES_PER_BATCH = 1_000
_MIN_ROWS_PER_TASK = 10_000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the table's schema."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay_as_stream(
    spark: SparkSession, data_dir: str, table: Table, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as several micro-batches, to backfill a streaming job.

    Micro-batches consist of whole files, so a table with fewer than `num_batches` files is first
    copied into smaller ones. Other tables are read in place.
    """
    folder = table_path(data_dir, table)
    df = read_table(spark, data_dir, table)
    if len(df.inputFiles()) < num_batches:
        folder = new_scratch_dir(spark, "replay")
        batch_size = df.count() / num_batches
        num_tasks = min(
            spark.sparkContext.defaultParallelism, 1 + batch_size // _MIN_ROWS_PER_TASK
        )
        df.write.option("maxRecordsPerFile", ceil(batch_size / num_tasks)).parquet(
            folder
        )
        df = spark.read.schema(table.ddl).parquet(folder)
    return read_file_stream(
        spark, folder, table, max(1, ceil(len(df.inputFiles()) / num_batches))
    )
