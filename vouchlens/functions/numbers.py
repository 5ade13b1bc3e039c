"""Order-preserving encoding of arbitrary-precision decimals, for exact counting and sorting.

Spark decimals are limited to 38 digits. Here each number is encoded as a canonical string that sorts in numeric order:
a sign prefix, the length of the integer part, then the digits without redundant zeros. For negative numbers,
the digits are replaced by their nines' complement and a high-sorting terminator is appended, reversing the order.
"""

from __future__ import annotations

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from vouchlens.functions.parsing import NUMBER
from vouchlens.functions.text import quoted

# Encoded numbers are wrapped in a struct with this single field to distinguish them from ordinary strings.
SORTABLE_FIELD = "sortable_number"

_COUNT_WIDTH = 10


def is_exact_number(data_type: DataType) -> bool:
    return isinstance(data_type, StructType) and data_type.names == [SORTABLE_FIELD]


def read_exact_number(name: str) -> Column:
    """Parse a plain decimal into a sortable struct without losing precision. The field is null for invalid input."""
    quoted_col = quoted(name)
    integer_part = rf"regexp_extract({quoted_col}, r'\A[ +-]*0*(\d*)')"
    fraction = rf"regexp_extract({quoted_col}, r'\.(\d*[1-9])')"
    magnitude = f"lpad(string(length({integer_part})), {_COUNT_WIDTH}, '0') || {integer_part} || {fraction}"
    return F.expr(
        rf"""named_struct('{SORTABLE_FIELD}', CASE WHEN {quoted_col} RLIKE r'{NUMBER}' THEN IF(
            {quoted_col} RLIKE '-[0.]*[1-9]', 'n' || translate({magnitude}, '{digits}', '{digits[::-1]}') || '~',
            'p' || {magnitude}
        ) END)"""
    )


def format_exact_number(sortable: Column) -> Column:
    """Decode the sortable field of an exact number to its shortest plain decimal string, such as `-0.25`."""
    is_negative = sortable.startswith("n")
    encoded = F.btrim(sortable, F.lit("np~"))
    magnitude = F.when(
        is_negative, F.translate(encoded, digits, digits[::-1])
    ).otherwise(encoded)
    int_length = F.substring(magnitude, 1, _COUNT_WIDTH).cast("int")
    integer_part = F.substring(magnitude, _COUNT_WIDTH + 1, int_length)
    fraction = F.substr(magnitude, int_length + _COUNT_WIDTH + 1)
    return F.concat(
        F.when(is_negative, "-").otherwise(""),
        F.when(int_length == 0, "0").otherwise(integer_part),
        F.when(fraction != "", ".").otherwise(""),
        fraction,
    )
