"""Load the DuckDB SQL reference implementations that tests compare query results against.

Each statement is stored next to its query as `<query name>.sql` and reads the raw tables as views of the same
names. The SQL favours readability over scalability. Three macro forms are expanded at load time: `@name` inlines
the named statement as a subquery, `@without(name, table, ...)` inlines it with the listed tables treated as empty,
and `@macro(column)` expands to an expression from `MACROS`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

MACROS = {
    "present": "nullif(nullif({0}, ''), 'null')",
    "integer": r"try_cast(regexp_extract({0}, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER)",
    "leading": r"try_cast(regexp_extract({0}, '^ *([+-]?\d+)', 1) AS INTEGER)",
    "number": r"try_cast(regexp_extract({0}, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(38, 18))",
    "flag": (
        "CASE WHEN lower(trim({0}, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true"
        " WHEN lower(trim({0}, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END"
    ),
    "time": (
        r"CASE WHEN regexp_full_match({0},"
        r" ' *\d\d\d\d-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?)? *')"
        r" THEN try_cast(regexp_replace(trim({0}), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
        r" - coalesce(try_cast(ltrim(regexp_extract({0}, '([+-]\d\d:\d\d) *$', 1), '+') AS INTERVAL),"
        r" INTERVAL 0 HOUR) END"
    ),
    "zone": (
        "CASE WHEN {0} IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' OR name = 'UTC')"
        " THEN {0} END"
    ),
    "local": "timezone({1}, timezone('UTC', {0}))",
    "title": (
        "array_to_string(list_transform(string_split({0}, ' '),"
        " lambda word: upper(word[1]) || lower(word[2:])), ' ')"
    ),
    "name": "regexp_replace(lower(trim({0}, ' ')), ' +', ' ', 'g')",
}


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for `name`."""
    return name in _files()


def get_sql(name: str) -> str:
    """Load the named SQL statement and expand its macros into a self-contained query."""
    return re.sub(
        r"@(\w+)(?:\(([\w., ]+)\))?",
        _expand_macro,
        _files()[name].read_text(encoding="utf-8"),
    )


def _expand_macro(match: re.Match[str]) -> str:
    name, arguments = match.groups()
    if name == "without":
        query_name, *tables = arguments.split(", ")
        empty_ctes = ", ".join(
            f"no_{table} AS (FROM {table} WHERE false)" for table in tables
        )
        override_ctes = ", ".join(f"{table} AS (FROM no_{table})" for table in tables)
        return f"(WITH {empty_ctes} FROM (WITH {override_ctes} FROM ({get_sql(query_name)})))"
    return f"({MACROS[name].format(*arguments.split(', ')) if arguments else get_sql(name)})"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
