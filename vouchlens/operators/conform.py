"""Cast raw tables to their declared schemas. No rows are dropped; unparseable values become null."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.functions.clock import valid_timezone_or_null, to_local_ntz
from vouchlens.functions.parsing import read_flag, read_integer, read_serial, read_time
from vouchlens.functions.text import column, non_empty, present
from vouchlens.sources.schema import PARSED_KINDS, ColumnKind, Table

# Maps a raw column name to an expression for its parsed value.
ColumnParser = Callable[[str], Column]

COLUMN_PARSERS: Mapping[ColumnKind, ColumnParser] = {
    ColumnKind.SERIAL: read_serial,
    ColumnKind.TEXT: present,
    ColumnKind.TIME: read_time,
    ColumnKind.INTEGER: read_integer,
    ColumnKind.FLAG: read_flag,
}


def conform(
    raw: DataFrame,
    table: Table,
    keep_null_text: bool = False,
    readers: Mapping[str, ColumnParser] | None = None,
) -> DataFrame:
    """Parse the table's columns into their declared types, keeping their names. Timestamps are parsed as instants.

    Args:
        keep_null_text: Treat the placeholder `null` in text columns as an ordinary value.
        readers: Parsers by column name, to override the defaults or to include additional columns.
    """
    parsers = {name: COLUMN_PARSERS[kind] for name, kind in table.columns.items()}
    if keep_null_text:
        parsers.update(dict.fromkeys(table.columns_of(ColumnKind.TEXT), non_empty))
    if table.key_is_identity:
        parsers[table.key] = column
    parsers.update(readers or {})
    return raw.select(*[parse(name).alias(name) for name, parse in parsers.items()])


def nullify_empty_strings(raw: DataFrame, table: Table) -> DataFrame:
    """Replace empty strings with null, leaving the table otherwise untyped."""
    return conform(
        raw,
        table,
        readers=dict.fromkeys(
            table.columns_of(ColumnKind.TEXT, *PARSED_KINDS), non_empty
        ),
    )


def convert_to_local_time(typed: DataFrame, table: Table) -> DataFrame:
    """Convert the `table.local_time` column of a typed table to each row's time zone.

    Two columns are added: `zone`, null if the time zone is invalid, and `instant`, the timestamp before conversion.
    """
    with_zone = typed.withColumns(
        {"zone": valid_timezone_or_null(table.zone), "instant": F.col(table.local_time)}
    )
    return with_zone.withColumn(
        table.local_time, to_local_ntz("instant", F.col("zone"))
    )


def conform_table(raw: DataFrame, table: Table) -> DataFrame:
    """Prepare a raw table for storage and downstream joins: parse types, convert to local time and rename columns."""
    typed = conform(raw, table, keep_null_text=True)
    if table.local_time:
        typed = convert_to_local_time(typed, table).select(*table.columns)
    return typed.withColumnsRenamed(dict(table.renames))


def is_cell_parseable(table: Table) -> Column:
    """Check whether an unpivoted `value` parses as the declared type of its `column_name`. Text always passes."""
    name = F.col("column_name")
    checks = [
        F.when(
            name.isin(table.columns_of(kind)),
            F.isnotnull(COLUMN_PARSERS[kind]("value")),
        )
        for kind in PARSED_KINDS
        if table.columns_of(kind)
    ]
    return F.coalesce(*checks, F.lit(True))
