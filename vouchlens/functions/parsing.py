"""Strict parsers that convert a named string column to typed values.

Spark's casts are too permissive (`2024` is a valid timestamp) and raise on invalid input in ANSI mode. Each
parser validates the format first and returns null on a mismatch, so malformed values never fail a job.
Leading and trailing spaces are ignored.

The parsers are SQL expressions because every job applies dozens of them, and each Column call would require a
JVM round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vouchlens.functions.text import quoted

# Timestamp patterns: a date, optionally followed by a time of day with an optional UTC offset.
DATE = r"\d\d\d\d-[01]\d-[0-3]\d"
TIME_OF_DAY = r"[T ][0-2]\d:[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
OFFSET = r"(?:Z|[+-]\d\d:\d\d)"

# Accepted boolean strings, matched case-insensitively.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

# Numeric patterns. INTEGER accepts a fractional part but does not capture it.
INTEGER = r"\A *([+-]?\d+)(?:\.\d+)? *\z"
NUMBER = r"\A *([+-]?\d+(?:\.\d+)?) *\z"


def read_time(name: str) -> Column:
    """Parse an ISO-8601 date or datetime as a timestamp. The offset defaults to UTC, not the session time zone."""
    quoted_col = quoted(name)
    return F.expr(rf"""try_cast(CASE
            WHEN {quoted_col} RLIKE r'\A *{DATE}{TIME_OF_DAY}{OFFSET} *\z' THEN {quoted_col}
            WHEN {quoted_col} RLIKE r'\A *{DATE} *\z' THEN trim({quoted_col}) || 'T00:00:00Z'
            WHEN {quoted_col} RLIKE r'\A *{DATE}{TIME_OF_DAY} *\z' THEN trim({quoted_col}) || 'Z'
        END AS timestamp_ltz)""")


def read_integer(name: str) -> Column:
    """Parse a 32-bit integer, truncating any fractional part, so `3.5` becomes 3."""
    return _extract(name, INTEGER, "int")


def read_serial(name: str) -> Column:
    """Parse a 64-bit ID from a string or typed column, truncating any fraction without losing integer precision."""
    is_string = F.typeof(F.expr(quoted(name))) == "string"
    return F.when(is_string, _extract(name, INTEGER, "bigint")).otherwise(
        F.expr(f"try_cast({quoted(name)} AS bigint)")
    )


def read_leading_integer(name: str) -> Column:
    """Parse the 32-bit integer at the start of the string, so `7 days` becomes 7."""
    return _extract(name, r"\A *([+-]?\d+)", "int")


def read_number(name: str, data_type: str = "double") -> Column:
    """Parse a plain decimal as `data_type`. Use `numbers.read_exact_number` for arbitrary precision."""
    return _extract(name, NUMBER, data_type)


def read_flag(name: str) -> Column:
    """Parse a boolean string, returning null for unrecognized values."""
    normalized = f"lower(trim({quoted(name)}))"
    return F.expr(
        f"CASE WHEN {normalized} IN {FALSE_WORDS} THEN false WHEN {normalized} IN {TRUE_WORDS} THEN true END"
    )


def _extract(name: str, pattern: str, data_type: str) -> Column:
    # Check the pattern before casting, because each failed try_cast incurs the cost of a JVM exception.
    quoted_col = quoted(name)
    return F.expr(
        f"IF({quoted_col} RLIKE r'{pattern}', try_cast(regexp_extract({quoted_col}, r'{pattern}', 1) AS {data_type}), NULL)"
    )
