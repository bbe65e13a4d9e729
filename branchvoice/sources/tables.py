"""Input tables, each stored in the data directory as a file or directory named `<table>.<format>`.

Use Parquet for large tables, JSON Lines for API client output, and CSV for manually maintained
lists.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from branchvoice.schemas import Table
from branchvoice.sources import files

_CSV_QUOTE_OPTIONS = {"escape": '"', "multiLine": True}
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": True,
        "enforceSchema": False,
        **_CSV_QUOTE_OPTIONS,
    },
}
_ROW_GROUP_BYTES = 128 * 2**20
# Below this size, shuffling a table is cheaper than counting its non-empty partitions.
_SMALL_SCAN_BYTES = 16 * 2**20


def table_path(data_dir: str, table: Table, file_format: str = "parquet") -> str:
    return f"{data_dir}/{table.name}.{file_format}"


def _detect_format(spark: SparkSession, data_dir: str, table: Table) -> str | None:
    formats = (
        fmt
        for fmt in _FORMAT_OPTIONS
        if files.exists(spark, table_path(data_dir, table, fmt))
    )
    return next(formats, None)


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    return _detect_format(spark, data_dir, table) is not None


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the table with its declared schema, using the first format found in `data_dir`."""
    file_format = _detect_format(spark, data_dir, table)
    if file_format is None:
        raise FileNotFoundError(f"{data_dir} holds no table {table.name}.")
    reader = (
        spark.read.format(file_format)
        .schema(table.ddl)
        .options(**_FORMAT_OPTIONS[file_format])
    )
    return reader.load(table_path(data_dir, table, file_format))


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    columns = [
        lit(None).cast(data_type).alias(name) for name, data_type in table.types.items()
    ]
    return spark.range(0).select(*columns).limit(0)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores by its unique `keys` before costly per-row work.

    Each Parquet row group is read by one task, so a table with few row groups leaves most cores
    idle. A scan that already uses more than half the cores is returned unchanged.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    paths = df.inputFiles()
    if not 0 < len(paths) <= cores // 2:
        return df
    total_bytes = sum(files.size_in_bytes(spark, unquote(path)) for path in paths)
    if total_bytes >= cores * _ROW_GROUP_BYTES // 2:
        return df
    if (
        total_bytes > _SMALL_SCAN_BYTES
        and df.select(spark_partition_id()).distinct().count() > cores // 2
    ):
        return df
    return df.repartition(cores, *keys)
