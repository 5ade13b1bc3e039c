"""Missing-value handling and string normalization for comparing labels, names and clubs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that the exports use for missing values.
NULL_TEXT = "null"


def column(value: Column | str) -> Column:
    """Return a Column unchanged, or resolve a string as an exact column name, treating dots literally."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def non_empty(name: str) -> Column:
    """Convert empty strings to null. The `null` placeholder is left unchanged."""
    return F.expr(f"IF({quoted(name)} != '', {quoted(name)}, NULL)")


def present(name: str) -> Column:
    """Convert empty strings and the `null` placeholder to null."""
    return F.expr(
        f"IF({quoted(name)} NOT IN ('', '{NULL_TEXT}'), {quoted(name)}, NULL)"
    )


def is_missing(name: str) -> Column:
    """Check whether the value is null, empty or the `null` placeholder. Never returns null."""
    return F.expr(f"({quoted(name)} IS NULL OR {quoted(name)} IN ('', '{NULL_TEXT}'))")


def title_case(text: Column | str) -> Column:
    """Uppercase the first letter of each space-separated word and lowercase the rest, without trimming."""
    return F.initcap(text)


def equals_ignore_case(text: Column | str, expected: str) -> Column:
    """Compare `text` to `expected` case-insensitively, without trimming. Null input returns false."""
    return F.equal_null(F.lower(text), F.lit(expected.lower()))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a label so that its variants group together."""
    return F.lower(F.trim(text))


def normalize_club(text: Column | str) -> Column:
    """Trim and uppercase a club name."""
    return F.upper(F.trim(text))


def normalize_name(text: Column | str) -> Column:
    """Trim and lowercase a person's name, collapsing repeated spaces."""
    return F.regexp_replace(normalize_label(text), " {2,}", " ")
