"""Pack multiple columns into one to reduce shuffle size, since each non-constant column adds per-row overhead."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.functions.clock import SECOND
from vouchlens.functions.text import quoted

# Values are delimited by `|`. Within a value, `~` is escaped as `~0` and `|` as `~1`. A bare `~` encodes null.
_ESCAPE = "coalesce(replace(replace(string({0}), '~', '~0'), '|', '~1'), '~')"
_UNESCAPE = (
    "CAST(IF({0} = '~', NULL, replace(replace({0}, '~1', '|'), '~0', '~')) AS {1})"
)

_LOW_HALF = 2**32 - 1


@dataclass(frozen=True)
class ColumnBundle:
    """Packs string, integer and boolean columns into one string. Spark cannot prune unused columns once packed.

    Attributes:
        name: Name of the packed column.
        types: Data type of each column to pack, keyed by column name.
        including: Already packed bundles to append after those columns.
    """

    name: str
    types: Mapping[str, str]
    including: tuple[ColumnBundle, ...] = ()

    def contents(self) -> list[tuple[str, str]]:
        return [
            *self.types.items(),
            *(field for bundle in self.including for field in bundle.contents()),
        ]

    def tie(self, df: DataFrame) -> DataFrame:
        """Replace the source columns with the packed column. A nested bundle left null by an outer join packs as nulls."""
        null_encodings = {
            bundle.name: "|".join("~" for _ in bundle.contents())
            for bundle in self.including
        }
        nested_cols = [
            F.coalesce(name, F.lit(encoding))
            for name, encoding in null_encodings.items()
        ]
        escaped_cols = [F.expr(_ESCAPE.format(quoted(name))) for name in self.types]
        return df.withColumn(
            self.name, F.concat_ws("|", *escaped_cols, *nested_cols)
        ).drop(*self.types, *null_encodings)

    def untie(self, df: DataFrame) -> DataFrame:
        """Unpack the bundle into its source columns, including those of nested bundles. Inverse of `tie`."""
        escaped_cols = {
            name: F.substring_index(
                F.substring_index(self.name, "|", position), "|", -1
            )
            for position, (name, _) in enumerate(self.contents(), 1)
        }
        decoded_cols = {
            name: F.expr(_UNESCAPE.format(quoted(name), data_type))
            for name, data_type in self.contents()
        }
        return df.withColumns(escaped_cols).withColumns(decoded_cols).drop(self.name)


def pack_timestamp_pair(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Pack two timestamps' epoch seconds into one long, `_seconds`, with microsecond remainders in `<name>_rest`.

    The remainder is zero for whole-second timestamps between 1970 and 2106, and an all-zero column compresses well.
    """
    seconds = {
        name: F.unix_seconds(name).bitwiseAND(_LOW_HALF)
        for name in (first_col, second_col)
    }
    remainders = {
        f"{name}_rest": F.unix_micros(name) - secs * SECOND
        for name, secs in seconds.items()
    }
    high, low = (F.coalesce(secs, F.lit(0)) for secs in seconds.values())
    return df.withColumns(
        {**remainders, "_seconds": F.shiftleft(high, 32).bitwiseOR(low)}
    ).drop(first_col, second_col)


def unpack_timestamp_pair(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Restore the two timestamp columns packed by `pack_timestamp_pair`."""
    seconds = {
        first_col: F.shiftrightunsigned("_seconds", 32),
        second_col: F.col("_seconds").bitwiseAND(_LOW_HALF),
    }
    timestamps = {
        name: F.timestamp_micros(secs * SECOND + F.col(f"{name}_rest"))
        for name, secs in seconds.items()
    }
    return df.withColumns(timestamps).drop(
        "_seconds", f"{first_col}_rest", f"{second_col}_rest"
    )
