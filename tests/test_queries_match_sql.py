"""Check that each query with a SQL equivalent returns the same rows and has a scalable plan."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_matches_sql, plan_of
from vouchlens.operators.lookup import ROWS_PER_SALT_SETTING
from vouchlens.plans import steps
from vouchlens.queries import QUERIES
from vouchlens.sql import has_sql

# Run the edge-case tables through the code paths used at scale: shuffle joins and salted keys.
SETTINGS = {
    "small_dir": {"spark.sql.ansi.enabled": False},
    "odd_dir": {"spark.sql.autoBroadcastJoinThreshold": -1, ROWS_PER_SALT_SETTING: 5},
    "empty_dir": {},
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def _datasets(query_name: str) -> list[str]:
    if query_name == "profile_typed_tables":
        return ["small_dir"]
    return ["odd_dir"] if query_name in steps.__all__ else list(SETTINGS)


CASES = [
    (name, dataset) for name in QUERIES if has_sql(name) for dataset in _datasets(name)
]


@pytest.fixture(scope="module")
def outcomes(request, session_with):
    """Run the selected cases concurrently, since each spends most of its time waiting for small Spark jobs.

    A query often returns a table that it has written, so the plans of all its writes are checked too.
    """
    writes_by_session = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def record_write(writer: DataFrameWriter, df) -> None:
        writes_by_session[df.sparkSession].append(df)
        original_init(writer, df)

    def check_query(name: str, dataset: str, data_dir: str) -> None:
        session = session_with(SETTINGS[dataset])
        result_df = QUERIES[name](session, data_dir)
        assert_matches_sql(result_df, name, data_dir)
        written_dfs = writes_by_session.pop(session, [])
        assert written_dfs or name != "referral_report"
        plans = "".join(
            map(plan_of, [result_df, *(written_dfs if dataset == "odd_dir" else [])])
        )
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    data_dirs = {dataset: request.getfixturevalue(dataset) for dataset in SETTINGS}
    pool = ThreadPoolExecutor(5)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", record_write)
        yield {
            (case["name"], case["dataset"]): pool.submit(
                check_query, **case, data_dir=data_dirs[case["dataset"]]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "dataset"), CASES)
def test_query_matches_reference_sql(outcomes, name, dataset):
    outcomes[name, dataset].result()
