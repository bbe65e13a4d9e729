"""Build large literals in a single JVM call; `lit` and `isin` make one call per element."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal. Constant folding parses it once, before any row is read."""
    return from_json(lit(json.dumps(value)), data_type)


def to_sql_string_list(values: Iterable[str]) -> str:
    """Format strings as a SQL list, hex-encoding non-alphanumeric values to prevent injection."""
    return ", ".join(
        f"'{value}'" if value.isalnum() else f"string(X'{value.encode().hex()}')"
        for value in sorted(values)
    )
