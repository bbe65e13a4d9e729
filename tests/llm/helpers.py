"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "row digest length tie group_size keep_id kept text_key age anchor start passages fingerprint "
    "component_id leads count size draw epochs last whole rest copy taken target stratum level "
    "n_words quality blob at findings scanned token_ids labels score record_id original a.b"
).split()


def make_corpus(spark, rows) -> DataFrame:
    """Build a corpus from (doc_id, text, lang, source) tuples. Omitted trailing fields are null."""
    table = pa.Table.from_pylist(
        [dict(zip(COLUMNS, row)) for row in rows], pa.schema(COLUMNS)
    )
    return spark.createDataFrame(table)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r", "en", "a"),
    (4, "one", "en", None),
    (5, "Éclair ÉCLAIR   😀 \x00 \x1f \x85 ΟΔΟΣ", "fr", "é"),
    (6, random_text(6, 80), "en", "a"),
    (6, random_text(6, 80), "en", "a"),
    (7, random_text(7, 70), None, "b"),
    (7, random_text(8, 90), "en", "b"),
    (None, random_text(6, 80), "en", "b"),
    (None, random_text(9, 60), "de", None),
    (-(2**63), random_text(10, 55).replace(" ", "\r\n"), "en", "B"),
    (2**63 - 2, random_text(10, 55), "en", "B"),
    (8, random_text(11, 120_000), "en", "long"),
]
