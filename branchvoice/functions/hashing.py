"""Row fingerprints, used as compact shuffle keys when only equality matters."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, length, when

FINGERPRINT_COLUMN = "_print"
_FINGERPRINT_BYTES = 32


def _serialize_value_sql(name: str) -> str:
    """Build SQL to serialise a value as self-delimiting text, with null as a dash and -0.0 as 0.0."""
    text = f"CAST(`{name}` AS string)"
    length_prefixed = f"octet_length({text}) || ':' || {text}"
    terminated = f"replace({text} || ';', '-0.0;', '0.0;')"
    return f"coalesce(IF(typeof(`{name}`) = 'string', {length_prefixed}, {terminated}), '-;')"


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a null-safe SHA-256 hash of string, numeric and datetime columns.

    Reviews are untrusted input, so a faster hash would be open to collision attacks.
    """
    values = ", ".join(map(_serialize_value_sql, columns))
    return expr(f"unhex(sha2(concat({values}), 256))").alias(FINGERPRINT_COLUMN)


def short_fingerprint(name: str) -> Column:
    """Return a column's `fingerprint`, or its serialised value if that is shorter than the hash."""
    serialized = expr(_serialize_value_sql(name)).cast("binary")
    is_short = length(serialized) < _FINGERPRINT_BYTES
    return (
        when(is_short, serialized)
        .otherwise(fingerprint([name]))
        .alias(FINGERPRINT_COLUMN)
    )
