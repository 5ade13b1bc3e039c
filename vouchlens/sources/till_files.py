"""Parse payment files from club tills (point of sale), ingested as one row of text per file.

The files are unquoted CSV, each with its own header: columns may be reordered, differently cased, missing or
unexpected. A byte-order mark and empty lines are ignored, and fields are never trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.sources.csv_files import BYTE_ORDER_MARK
from vouchlens.sources.schema import PAYMENTS


def split_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file: `file_name`, lowercased `header` fields (empty for an empty file) and data `lines`."""
    text = F.regexp_replace(
        F.coalesce("csv_text", F.lit("")), rf"\A{BYTE_ORDER_MARK}", ""
    )
    split_df = files_df.select(
        "file_name", F.array_remove(F.split(text, r"\r?\n"), "").alias("lines")
    )
    return split_df.select(
        "file_name",
        F.coalesce(F.split(F.lower(F.get("lines", 0)), ","), F.array()).alias("header"),
        F.slice("lines", 2, F.size("lines")).alias("lines"),
    )


def expected_columns() -> Column:
    """Return the required column names as a sorted array."""
    return F.lit(sorted(PAYMENTS.columns))


def find_missing_columns(header: Column | str) -> Column:
    """Return the required column names missing from `header`, as a sorted array."""
    return F.array_except(expected_columns(), header)


def parse_payment_records(files_df: DataFrame) -> DataFrame:
    """Parse each data line into a row, resolving the six payment columns against the file's header.

    The output also includes `file_name`, a 1-based `record_no`, the raw `line`, `header_is_complete`, and
    `surplus_fields`, which is negative when a line has fewer fields than its header.
    """
    positions = [
        F.array_position("header", name).cast("int") - 1 for name in PAYMENTS.columns
    ]
    indexed_df = split_files(files_df).select(
        "file_name",
        "lines",
        F.array(*positions).alias("positions"),
        F.size("header").alias("header_fields"),
        (F.size(find_missing_columns("header")) == 0).alias("header_is_complete"),
    )
    lines_df = indexed_df.select("*", F.posexplode("lines").alias("line_index", "line"))
    return lines_df.withColumn("fields", F.split("line", ",")).select(
        "file_name",
        (F.col("line_index") + 1).alias("record_no"),
        *[
            F.expr(f"nullif(get(fields, positions[{index}]), '')").alias(name)
            for index, name in enumerate(PAYMENTS.columns)
        ],
        "line",
        "header_is_complete",
        (F.size("fields") - F.col("header_fields")).alias("surplus_fields"),
    )
