"""Timestamp and calendar period expressions that are independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    timestamp_add,
    trunc,
    when,
)

PLAIN_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Alternative formats commonly exported by spreadsheets and other tools.
COMMON_FORMATS = ("yyyy-MM-dd", "yyyy-MM-ddTHH:mm:ss", "MM/dd/yyyy HH:mm")
# Spark's output format. Years outside 1 to 9999 may have a sign and extra digits.
ANY_YEAR_FORMAT = "uuuu-MM-dd HH:mm:ss"

# Timestamps are stored as 64-bit microsecond counts.
_MAX_EPOCH_SECONDS = (2**63 - 1) // 10**6
_PARTITION_YEAR_BOUNDS = (2000, 2100)
_FIELD_PATTERNS = {"yyyy": r"((?!0000)\d{4})", "uuuu": r"([+-]?\d{4,6})"}
_FIELD_PATTERNS |= dict.fromkeys(("MM", "dd", "HH", "mm", "ss"), r"(\d\d)")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC `timestamp_ntz`, or null on overflow (about 290,000 years)."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return when(in_range, timestamp_add("SECOND", seconds, epoch))


def parse_timestamp(text: Column, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse with `PLAIN_FORMAT`, then each fallback; return null if none yields a valid date.

    In a format, yyyy, MM, dd, HH, mm and ss match exactly that many digits. Other text is literal.
    """
    return coalesce(
        *(_parse_with_format(text, fmt) for fmt in (PLAIN_FORMAT, *fallback_formats))
    )


def _parse_with_format(text: Column, date_format: str) -> Column:
    parts = re.split(f"({'|'.join(_FIELD_PATTERNS)})", date_format)
    pattern = (
        r"\A"
        + "".join(_FIELD_PATTERNS.get(part) or re.escape(part) for part in parts)
        + r"\z"
    )
    groups = {
        part.replace("u", "y"): f"${i}" for i, part in enumerate(parts[1::2], start=1)
    }
    if not {"yyyy", "MM", "dd"} <= groups.keys():
        raise ValueError(f"The date format {date_format!r} lacks year, month or day.")
    replacement = re.sub(r"\w+", lambda field: groups.get(field[0], "00"), PLAIN_FORMAT)
    normalized = (
        text
        if date_format == PLAIN_FORMAT
        else regexp_replace(text, pattern, replacement)
    )
    return when(text.rlike(pattern), normalized.try_cast("timestamp_ntz"))


def period_start(timestamp_col: str, period: str) -> Column:
    """Truncate to the start date of the "day", "week" (Monday), "month", "quarter" or "year"."""
    if period not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"Unknown period: {period!r}")
    day = col(timestamp_col).cast("date")
    return day if period == "day" else trunc(day, period)


def partition_year(timestamp: Column) -> Column:
    """Return the year, clamped so that outliers fall into the first or last partition."""
    min_year, max_year = _PARTITION_YEAR_BOUNDS
    year = F.year(timestamp)
    return (
        when(year < min_year, min_year).when(year > max_year, max_year).otherwise(year)
    )
