"""Warehouse maintenance jobs: reset, restore, view publishing and schema migration."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StructType

from branchvoice.plans import enrich, load, star_schema
from branchvoice.schemas import (
    LOADED_FILES,
    MONTHLY_TREND,
    NEW_REVIEW_TOPICS,
    RAW_REVIEWS,
    REJECTED_RECORDS,
    SNAPSHOT_CSV,
    STAR_TABLES,
    TOPIC_MODEL,
    WAREHOUSE_TABLES,
)
from branchvoice.sources.csv_files import read_large_csv
from branchvoice.sources.warehouse import Warehouse

_SERIAL_ID_TABLES = (RAW_REVIEWS, *STAR_TABLES)
# These accumulate state across loads. Unless truncated, a reload would skip or double-count data.
_LOAD_HISTORY_TABLES = (
    LOADED_FILES,
    REJECTED_RECORDS,
    MONTHLY_TREND,
    TOPIC_MODEL,
    NEW_REVIEW_TOPICS,
)


def get_id_ranges(warehouse: Warehouse) -> DataFrame:
    """Return the row count and min and max id of the raw table and each star schema table."""
    id_ranges = [
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("rows"),
            F.min(table.serial).alias("least_id"),
            F.max(table.serial).alias("greatest_id"),
        )
        for table in _SERIAL_ID_TABLES
    ]
    return reduce(DataFrame.union, id_ranges)


def reset_and_reload(
    warehouse: Warehouse, records: DataFrame, stop_words: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Truncate the raw table and star schema, and reload them from landing records with ids from 1.

    Readers see the old tables until the new ones are complete. Returns each table's row count
    before and after.
    """
    with warehouse.transaction():
        counts_before = get_id_ranges(warehouse).selectExpr(
            "table_name", "rows AS rows_before"
        )
        warehouse.truncate(*_SERIAL_ID_TABLES, *_LOAD_HISTORY_TABLES)
        load.load_files(warehouse, records)
        enrich.remove_duplicates(warehouse)
        star_schema.append_reviews(
            warehouse, enrich.analyze_sentiment(warehouse, stop_words, lexicon)
        )
    load.write_snapshot(warehouse)
    return counts_before.join(
        get_id_ranges(warehouse).withColumnRenamed("rows", "rows_after"), "table_name"
    )


def restore_from_snapshot(warehouse: Warehouse, snapshot_path: str) -> DataFrame:
    """Overwrite the raw table from a CSV snapshot, preserving ids, and return the restored rows.

    The load history is cleared, so that files which arrived after the snapshot are reloaded.
    """
    with warehouse.transaction():
        warehouse.truncate(*_LOAD_HISTORY_TABLES)
        snapshot = read_large_csv(warehouse.spark, snapshot_path, SNAPSHOT_CSV)
        return warehouse.replace(RAW_REVIEWS, snapshot)


def publish_views(warehouse: Warehouse, database: str) -> list[str]:
    """Create catalog views over the current version of each table, and return their names.

    With a shared metastore, other applications can then query the warehouse by name. Upsert tables
    are skipped, because their folders also contain superseded rows.
    """
    spark, view_names = warehouse.spark, []
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for table in WAREHOUSE_TABLES.values():
        if table.key or not warehouse.exists(table):
            continue
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in table.types.items()
        )
        selects = [f"SELECT {null_columns} WHERE false"] + [
            f"SELECT {', '.join(table.columns)} FROM parquet.{_quote_identifier(folder)}"
            for folder in warehouse.filled_folders(table, warehouse.folders(table))
        ]
        view = f"{_quote_identifier(database)}.{table.name}"
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {' UNION ALL '.join(selects)}")
        view_names.append(table.name)
    return view_names


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def add_language_column(warehouse: Warehouse) -> DataFrame:
    """Migrate a raw table whose older files lack the language column, and return its rows.

    Old and new files may share a folder. Missing and empty languages become null, which language
    detection filters on; '' was a legacy default that caused detection to skip rows.
    """
    migrated_table = RAW_REVIEWS.widened("from_old_file boolean")
    # Spark applies this default only to Parquet files that lack the column.
    sentinel = uuid.uuid4().hex
    schema = StructType.fromDDL(migrated_table.ddl)
    schema["language"].metadata = {"EXISTS_DEFAULT": f"'{sentinel}'"}
    language = col("language")
    # Preserve the from_old_file flag in files written by an earlier migration.
    column_updates = {
        "language": when(~language.isin("", sentinel), language),
        "from_old_file": coalesce("from_old_file", language.eqNullSafe(sentinel)),
    }
    with warehouse.transaction():
        folders = warehouse.folders(RAW_REVIEWS)
        reviews = warehouse.spark.read.schema(schema).parquet(*folders)
        return warehouse.rewrite(
            RAW_REVIEWS, folders, reviews.withColumns(column_updates)
        )
