"""As-of joins that find the facts adjacent to a row in time without joining it to every fact with the same key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.operators.frames import union_all
from vouchlens.operators.running import first_after, last_before, running, total_after
from vouchlens.sources.scratch import MaterializedTable, materialize


def join_as_of(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    time_col: str,
    probe_id: str,
    fact_order: Sequence[str] = (),
    store: Callable[..., MaterializedTable] = materialize,
) -> DataFrame:
    """Join each probe row to the nearest preceding and following facts with the same key.

    Both DataFrames must have non-null `key` and `time_col` columns. `probe_id` uniquely identifies a probe, and
    `fact_order` breaks ties between facts with the same key and time. Three columns are added, and any that the
    caller doesn't use are pruned from the plan:

    - `previous`: the last fact at or before the probe, as a struct, or null;
    - `following`: the first fact strictly after the probe, as a struct, or null;
    - `later_count`: the number of facts strictly after the probe.
    """
    fact_cols = [name for name in facts.columns if name != key]
    tiebreakers = {
        f"_order_{index}": F.col(name) for index, name in enumerate(fact_order)
    }
    fact_rows = facts.withColumns({**tiebreakers, "_fact": F.struct(*fact_cols)})
    timeline = union_all(
        [probes, fact_rows.select(key, time_col, *tiebreakers, "_fact")]
    )
    measures = {
        "previous": last_before("_fact"),
        "following": first_after("_fact"),
        "later_count": total_after(F.isnotnull("_fact").cast("int")),
    }
    # Facts have a null probe id and nulls sort first, so facts precede probes with the same timestamp.
    windowed = running(
        timeline, [key], [time_col, probe_id, *tiebreakers], measures, store
    )
    return windowed.filter(F.isnotnull(probe_id)).select(*probes.columns, *measures)
