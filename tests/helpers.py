"""Helpers for building small test tables and comparing results regardless of row order."""

import csv
import io
import math
import string
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from branchvoice.schemas import RAW_REVIEWS, Table
from branchvoice.session import (
    BROADCAST_BYTES,
    DENSE_LABELS,
    INLINE_POINTS,
    INLINE_WORDS,
    ROWS_PER_TASK,
)

# Low thresholds force tiny inputs to use the plans meant for tables too large to broadcast.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: 400,
    INLINE_WORDS: 2,
    INLINE_POINTS: 0,
    ROWS_PER_TASK: 5,
    DENSE_LABELS: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<text: string, rating: double, time: bigint>>": pa.list_(
        pa.struct({"text": pa.string(), "rating": pa.float64(), "time": pa.int64()})
    ),
}


def arrow_table(table: Table, rows) -> pa.Table:
    """Build an Arrow table from tuples of all columns, or dicts whose omitted columns are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table: Table, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), table.ddl)


def reviews(spark, *rows: dict) -> DataFrame:
    """Build a raw reviews DataFrame. Each id defaults to the row's 1-based position."""
    return make_df(
        spark, RAW_REVIEWS, [{"id": n} | row for n, row in enumerate(rows, start=1)]
    )


def write_tables(folder: Path, tables: dict) -> str:
    for table, rows in tables.items():
        pq.write_table(arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def make_csv_line(
    text: str, rating: str = "4", date: str = "2024-01-02 03:04:05"
) -> str:
    return f"p,Bank,Bank Branch,Rue,{text},{rating},{date}"


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def read_csv_records(folder: str, table: Table) -> list[list[str]]:
    """Read a table's CSV records in file order, using Python's CSV reader in strict mode."""
    records = []
    for path in sorted((local_path(folder) / table.name).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, strict=True)
        assert header == table.columns
        records += rows
    return records


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def explain_plan(result: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain(mode)
    return stdout.getvalue()


def measure_shuffle_bytes(spark, job) -> int:
    """Run the job and return the number of shuffle bytes it wrote."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key(row: tuple) -> str:
    return repr(
        [round(value, 6) + 0 if isinstance(value, float) else value for value in row]
    )


def rows_of(result, *columns: str) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples, in a canonical order."""
    if columns:
        result = result.select(list(columns))
    return sorted(
        zip(*(column.to_pylist() for column in _as_arrow(result).columns)),
        key=_sort_key,
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(result, expected) -> None:
    """Assert equal rows, including duplicates, in any order. `expected` may be a list of tuples."""
    actual_rows = rows_of(result)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else rows_of(expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    actual = _as_arrow(result)
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)


def reference_tokens(text: str | None, stop_words=()) -> list[str]:
    normalized = "".join(
        char for char in (text or "").lower() if char not in string.punctuation
    )
    return [word for word in normalized.split() if word not in stop_words]


@contextmanager
def settings(spark, values: dict):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
