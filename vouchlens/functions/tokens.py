"""Compact binary encoding of IDs and phone numbers, since fast shuffle codecs do not compress hex strings.

A 32-character lowercase hex token is packed into 16 bytes. Other strings keep their bytes, plus one padding byte if
they are 16 bytes or longer. The encoding is collision-free and preserves equality, but not sort order.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from vouchlens.functions.text import quoted

_PACK = """
    CASE WHEN octet_length({0}) < 16 THEN binary({0})
    WHEN octet_length({0}) = 32 AND {0} RLIKE '^[0-9a-f]{{32}}' THEN unhex({0})
    ELSE binary(concat({0}, ' ')) END
"""
_UNPACK = """
    CASE WHEN length({0}) < 16 THEN string({0})
    WHEN length({0}) = 16 THEN lower(hex({0}))
    ELSE string(substring({0}, 1, length({0}) - 1)) END
"""


def pack_tokens(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Encode the given string columns as compact binary, ignoring any that are not in the DataFrame."""
    return _convert(df, columns, _PACK)


def unpack_tokens(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Restore the string columns encoded by `pack_tokens`."""
    return _convert(df, columns, _UNPACK)


def _convert(df: DataFrame, columns: Collection[str], template: str) -> DataFrame:
    return df.selectExpr(
        *[
            (template + " AS {0}" if name in columns else "{0}").format(quoted(name))
            for name in df.columns
        ]
    )
