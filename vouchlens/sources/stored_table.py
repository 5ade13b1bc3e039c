"""A versioned, merge-on-read Parquet table with atomic commits for batch merges and streaming writes.

Each commit is a regular Spark write to a new numbered directory and becomes visible only once Spark writes the
`_SUCCESS` marker. A delta contains only the rows it adds or replaces, and files are immutable.
Concurrent writers are not supported.

Tiered compaction merges small deltas into larger ones without rewriting the base snapshot. Both the directories
opened per read and the rewrites per row therefore grow only logarithmically with the number of commits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import takewhile
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vouchlens.functions.logic import all_of
from vouchlens.operators.frames import literal_rows, union_all
from vouchlens.operators.lookup import (
    transform_matching_rows,
    having_match,
    prefilter_by_keys,
)
from vouchlens.sources.filesystem import HadoopFileSystem, ManagedFolder, join
from vouchlens.sources.scratch import PARQUET_OPTIONS

# Number of deltas in a tier that triggers compaction into a single delta in the next tier.
FOLD_SIZE = 16

# Marker added to the latest version's directory before the next write. While absent, the cached listing is valid.
_FOLLOWED = "_FOLLOWED"


class _Version(NamedTuple):
    """A directory covering commits `first` to `number`. A snapshot has `first` = -1 and covers all earlier ones."""

    number: int
    first: int
    tier: int
    folder: str = ""

    @property
    def label(self) -> str:
        kind = (
            "snapshot"
            if self.first < 0
            else f"folded.{self.first}.{self.tier}" if self.tier else "changes"
        )
        return f"{self.number:010d}-{kind}"

    @classmethod
    def parse(cls, folder: str) -> _Version:
        number, kind, _ = folder.rpartition("/")[2].split("-")
        first, tier = {"snapshot": (-1, -1), "changes": (number, 0)}.get(
            kind
        ) or kind.split(".")[1:]
        return cls(int(number), int(first), int(tier), folder)


class StoredTable:
    """A versioned table at `path`. Supports upserts if `keys` is given, and is append-only otherwise.

    Writes are aligned to `schema`: extra columns are dropped and missing ones are filled with null. If `clustered_by`
    is given, compacted deltas are clustered by that column so that filters on it can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        clustered_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._files = HadoopFileSystem(spark)
        self._fields = StructType.fromDDL(schema).fields
        self._clustered_by = clustered_by
        self._remembered: list[_Version] = []
        self._own_folders: list[ManagedFolder] = []

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return bool(self._live_versions())

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if there are no commits."""
        return max((version.number for version in self._live_versions()), default=None)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version` (default: latest). Later commits don't affect the returned DataFrame."""
        if version is None:
            return self._current(self._live_versions(), self._scan)
        return self._current(
            _minimal_covering_versions(
                [v for v in self._versions() if v.number <= version]
            ),
            self._scan,
        )

    def read_matching(self, keys_df: DataFrame, key: str) -> DataFrame:
        """Read the current rows whose `key` appears in `keys_df`. `key` must be one of the table's key columns.

        Other rows are filtered out during the scan, so a small batch doesn't shuffle the whole table.
        """
        return self.read_where(
            lambda rows: having_match(
                prefilter_by_keys(rows, keys_df, key), keys_df, key
            )
        )

    def read_where(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the current rows that pass `filter_fn`. If it keeps a version of a key, it must keep all later ones."""
        return self._current(
            self._live_versions(), lambda versions: filter_fn(self._scan(versions))
        )

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the table with `rows` and return the new version number."""
        number = self._next_number()
        self._write(rows, _Version(number, -1, -1))
        return number

    def append(self, rows: DataFrame, version: int | None = None) -> int:
        """Append rows. Streaming jobs pass the batch ID as `version` to make retries idempotent."""
        return self._change(rows, version)

    def replace(
        self, rows: DataFrame, version: int | None = None, remove: Column | None = None
    ) -> int:
        """Upsert `rows`, replacing all existing rows with the same keys. Rows matching `remove` become tombstones."""
        if not self._keys:
            raise ValueError(
                f"The table at {self._path} has no keys to replace rows by."
            )
        return self._change(rows, version, remove)

    def replace_keys(
        self, old: DataFrame, rows: DataFrame, version: int | None = None
    ) -> int:
        """Upsert `rows` as in `replace`, and delete the keys in `old` that have no replacement rows."""
        changes_df = union_all([old.withColumn("_is_old", F.lit(True)), rows])
        return self.replace(changes_df, version, remove=F.col("_is_old"))

    def compact(self) -> None:
        """Compact the snapshot and all deltas into a new snapshot, so reads no longer need to merge them."""
        live_versions = self._live_versions()
        if len(live_versions) > 1:
            self._write(self.read(), _Version(live_versions[-1].number, -1, -1))

    def superseded_folders(self) -> list[str]:
        """List the directories needed only for time travel. The table's owner is responsible for deleting them."""
        versions = self._versions()
        return sorted(
            version.folder
            for version in set(versions) - set(_minimal_covering_versions(versions))
        )

    def remove_own_superseded(self) -> None:
        """Delete the superseded and uncommitted directories written by this instance."""
        live_dir_names = {basename(version.folder) for version in self._live_versions()}
        for folder in self._own_folders:
            if basename(folder.path) not in live_dir_names:
                folder.remove()

    def _next_number(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def _change(
        self, rows: DataFrame, number: int | None, remove: Column | None = None
    ) -> int:
        next_number = self._next_number()
        number = next_number if number is None else number
        if number >= next_number:
            self._write(rows, _Version(number, number, 0), remove)
        else:
            # A replayed batch must still be evaluated, or its streaming state updates would not be committed.
            rows.write.format("noop").mode("append").save()
        self._fold()
        return number

    def _fold(self) -> None:
        """Run tiered compaction. Tombstones are retained because the deleted rows may exist in older versions."""
        while live_versions := self._live_versions():
            deltas = list(
                takewhile(
                    lambda version: version.tier == live_versions[-1].tier,
                    reversed(live_versions),
                )
            )[::-1]
            if len(deltas) < FOLD_SIZE:
                return
            df = self._newest(deltas, self._scan)
            sort_col = self._clustered_by
            df = (
                df.repartitionByRange(sort_col).sortWithinPartitions(sort_col)
                if sort_col
                else df.hint("rebalance")
            )
            self._write(
                df,
                _Version(deltas[-1].number, deltas[0].first, deltas[0].tier + 1),
                F.col("_removed"),
            )

    def _write(
        self, rows: DataFrame, version: _Version, remove: Column | None = None
    ) -> None:
        input_cols = set(rows.columns)
        versioned_df = rows.select(
            *[
                (
                    f.name
                    if f.name in input_cols
                    else F.lit(None).cast(f.dataType).alias(f.name)
                )
                for f in self._fields
            ],
            F.lit(version.number).cast("bigint").alias("_version"),
            (
                F.lit(False) if remove is None else F.equal_null(remove, F.lit(True))
            ).alias("_removed"),
        )
        live_versions = self._live_versions()
        if live_versions:
            self._files.touch(join(live_versions[-1].folder, _FOLLOWED))
        self._own_folders.append(ManagedFolder(self._spark, self._path, version.label))
        folder = self._own_folders[-1].path
        writer = versioned_df.write.options(**PARQUET_OPTIONS)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder
        )
        self._remembered = _minimal_covering_versions(
            [*live_versions, version._replace(folder=folder)]
        )

    def _current(
        self,
        versions: Sequence[_Version],
        scan: Callable[[Sequence[_Version]], DataFrame],
    ) -> DataFrame:
        if not versions:
            return literal_rows(self._spark, [], self._schema)
        return (
            self._newest(versions, scan)
            .filter("NOT _removed")
            .drop("_version", "_removed")
        )

    def _newest(
        self,
        versions: Sequence[_Version],
        scan: Callable[[Sequence[_Version]], DataFrame],
    ) -> DataFrame:
        """Return each key's rows from the latest version that contains the key."""
        df = scan(versions)
        if not self._keys or len(versions) == 1:
            return df
        changes_df = scan(versions[1:]).select(*self._keys, "_version")
        latest_df = (
            changes_df.groupBy(*self._keys)
            .agg(F.max("_version").alias("_newest"))
            .alias("newest")
        )
        keys_match = all_of(
            F.col(f"stored.{key}").eqNullSafe(F.col(f"newest.{key}"))
            for key in self._keys
        )
        is_stale = keys_match & (F.col("_version") < F.col("_newest"))
        return transform_matching_rows(
            df,
            changes_df,
            self._keys,
            lambda matched_df: matched_df.alias("stored").join(
                latest_df, is_stale, "left_anti"
            ),
        )

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._schema}, _version bigint, _removed boolean"
        )
        return reader.parquet(*[version.folder for version in versions])

    def _versions(self) -> list[_Version]:
        markers = self._files.find(self._path, "[0-9]*-*-*/_SUCCESS")
        return [_Version.parse(marker.path.rpartition("/")[0]) for marker in markers]

    def _live_versions(self) -> list[_Version]:
        latest_dir = self._remembered[-1].folder if self._remembered else None
        if (
            not latest_dir
            or self._files.exists(join(latest_dir, _FOLLOWED))
            or not self._files.exists(latest_dir)
        ):
            self._remembered = _minimal_covering_versions(self._versions())
        return self._remembered


def _minimal_covering_versions(versions: Sequence[_Version]) -> list[_Version]:
    """Return the minimal set of versions that covers all commits up to the latest, oldest first."""
    selected: list[_Version] = []
    for version in sorted(
        versions, key=lambda version: (-version.number, version.first)
    ):
        if not selected or version.number < selected[-1].first:
            selected.append(version)
    return selected[::-1]
