"""Test stored tables and intermediate tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import sorted_rows
from vouchlens.operators.frames import literal_rows
from vouchlens.session import default_settings
from vouchlens.sources import scratch, stored_table
from vouchlens.sources.filesystem import HadoopFileSystem
from vouchlens.sources.stored_table import StoredTable

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


@pytest.fixture
def rows(spark):
    return lambda *values: literal_rows(spark, values, SCHEMA)


def test_replace_overwrites_only_rows_with_matching_keys(table, rows):
    assert not table.exists() and sorted_rows(table.read()) == []
    first_version = table.overwrite(
        rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5))
    )
    table.replace(
        rows(("a", 6), ("c", 0), (None, 7), ("d", 8), ("d", 8)),
        remove=F.col("value") == 0,
    )
    assert sorted_rows(table.read()) == [
        (None, 7),
        ("a", 6),
        ("b", 3),
        ("d", 8),
        ("d", 8),
    ]
    assert sorted_rows(
        table.read_matching(rows(("a", 0), ("a", 0), ("b", 0), ("c", 0)), "key")
    ) == [("a", 6), ("b", 3)]
    assert len(sorted_rows(table.read(first_version))) == 5


def test_append_is_idempotent_per_version(table, rows):
    for value in (1, 2):
        table.append(rows(("a", value)), version=0)
    assert sorted_rows(table.read()) == [("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.overwrite(rows(("a", 1)))
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "'a' AS key", "IF(id = 7, raise_error('lost'), 2) AS value"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert sorted_rows(table.read()) == [("a", 1)]
    table.replace(rows(("a", 3)))
    assert sorted_rows(table.read()) == [("a", 3)]


def test_tiered_compaction_avoids_snapshot_rewrite_and_version_relisting(
    spark, tmp_path, table, rows, monkeypatch
):
    monkeypatch.setattr(stored_table, "FOLD_SIZE", 3)
    table.overwrite(rows(("base", -1), ("gone", -1)))
    snapshot_files = set(table.read().inputFiles())
    with monkeypatch.context() as patch:
        patch.setattr(
            HadoopFileSystem,
            "find",
            lambda *_: pytest.fail("The versions were listed again."),
        )
        table.replace_keys(rows(("gone", None)), rows())
        for value in range(9):
            table.replace(rows(("same", value), (f"own{value}", value)))

    reopened = StoredTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])
    assert sorted_rows(reopened.read()) == [
        ("base", -1),
        *((f"own{value}", value) for value in range(9)),
        ("same", 8),
    ]
    current_files = set(reopened.read().inputFiles())
    assert (
        snapshot_files < current_files
        and len({Path(file).parent for file in current_files}) == 3
    )
    assert len(table.superseded_folders()) == 12
    assert sorted_rows(table.read(2)) == [("base", -1), ("own0", 0), ("same", 0)]

    reopened.replace(rows(("same", 99)))
    reopened.compact()
    assert ("same", 99) in sorted_rows(table.read()) and len(
        {Path(file).parent for file in table.read().inputFiles()}
    ) == 1


def test_appended_batches_are_compacted(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(stored_table, "FOLD_SIZE", 2)
    table = StoredTable(spark, str(tmp_path), SCHEMA, clustered_by="value")
    for batch_id in (0, 1, 1, 4, 7):
        table.append(rows(("a", batch_id)), version=batch_id)
    assert sorted_rows(table.read()) == [("a", 0), ("a", 1), ("a", 4), ("a", 7)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_workspace_deletes_tables_on_exit_unless_retained(spark, rows):
    with scratch.Workspace(spark) as workspace:
        temp_table = workspace.store(rows(("a", 1)))
        retained_table = workspace.store(rows(("b", 2), ("c", 3)), total=F.sum("value"))
        retained_df = workspace.keep(retained_table)
    assert not HadoopFileSystem(spark).exists(temp_table.folder.path)
    assert (
        retained_table.rows,
        retained_table.metrics["total"],
        retained_df.count(),
    ) == (2, 5, 2)


def test_scratch_root_uses_configured_checkpoint_dir(tmp_path):
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_SETTING: str(tmp_path)}
    )
    assert Path(scratch.scratch_root(configured_session)).parent == tmp_path
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_preserve_existing_config_and_reset_on_exit(session_with):
    session = session_with({"spark.test.own": "mine"})
    with default_settings(
        session, {"spark.test.own": "default", "spark.test.unset": "default"}
    ):
        assert (
            session.conf.get("spark.test.own"),
            session.conf.get("spark.test.unset"),
        ) == ("mine", "default")
    assert (
        session.conf.get("spark.test.own"),
        session.conf.get("spark.test.unset", None),
    ) == ("mine", None)
