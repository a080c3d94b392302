"""Plain Parquet tables partitioned by month, with atomic multi-table commits.

    <root>/<table>/bill_year=2021/bill_month=3/*.parquet

A table directory contains only current rows, so any Parquet reader can use it. However, a bill spans
three tables and Spark commits only one at a time. Each commit is therefore written to ``_staged``
first, then published through a single manifest (``marker.json``) listing the files to add and remove.
If the job fails before publishing the manifest, the tables are unchanged; if it fails afterwards, the
next job to open the store completes the file moves. Removed files are retained under ``_superseded``.
"""

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial
from itertools import accumulate, filterfalse
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterbook.files import Folder
from meterbook.functions.periods import Period
from meterbook.operators.keys import KeySet
from meterbook.runtime import run_concurrently
from meterbook.schemas import PERIOD_KEYS

STAGED = "_staged"
PUBLISHED = "_published"
SUPERSEDED = "_superseded"
MAX_PUBLISH_ATTEMPTS = 3

_folder_write_locks = defaultdict(threading.RLock)


class Table(NamedTuple):
    """A table definition. Each data file holds one sorted range of ``key`` within a monthly partition."""

    name: str
    schema: StructType
    key: Sequence[str]
    rows_per_file: int = 1_000_000


class ProgressMarker(NamedTuple):
    """A named progress value, such as a stream's last batch id, committed atomically with the data."""

    name: str
    step: int = 0


class Write(NamedTuple):
    """Rows to write to a table, superseding the files in ``replaces``. ``clustered`` rows skip the shuffle."""

    table: Table
    rows: DataFrame
    replaces: Collection[str] = ()
    clustered: bool = False


@dataclass(frozen=True)
class Snapshot:
    """The data ``files`` under ``folder`` at a given ``version``. ``added`` lists those written by that version."""

    spark: SparkSession
    folder: str
    version: int = 0
    files: Sequence[str] = ()
    added: Sequence[str] = ()
    marks: Mapping[str, int] = field(default_factory=dict)

    def has_reached(self, mark: ProgressMarker) -> bool:
        return self.marks.get(mark.name, -1) >= mark.step

    def periods(self) -> set[Period]:
        return set(map(_parse_partition_period, self.files))

    def files_of(
        self, table: Table, periods: Collection[Period] | None = None
    ) -> list[str]:
        files = [file for file in self.files if file.startswith(f"{table.name}/")]
        return (
            files
            if periods is None
            else [file for file in files if _parse_partition_period(file) in periods]
        )

    def additions(self) -> "Snapshot":
        return replace(self, files=self.added)

    def read(
        self, table: Table, periods: Collection[Period] | None = None
    ) -> DataFrame:
        """Read a table as of this snapshot. Later appends are not visible; reading fails if the files are replaced."""
        if not (
            paths := [f"{self.folder}/{file}" for file in self.files_of(table, periods)]
        ):
            null_exprs = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in table.schema
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        reader = self.spark.read.schema(table.schema).option(
            "basePath", f"{self.folder}/{table.name}"
        )
        return reader.parquet(*paths).selectExpr(*table.schema.fieldNames())

    def upsert(self, table: Table, df: DataFrame, keys: KeySet) -> Write:
        """Build a write that replaces the rows matching ``keys`` with ``df``, rewriting only the affected files."""
        if not keys.ranges or not self.files_of(table, keys.periods):
            return Write(table, df)
        paths_df = (
            self.read(table, keys.periods)
            .filter(keys.condition())
            .select("_metadata.file_path")
            .distinct()
        )
        affected_files = [
            "/".join(path.split("/")[-4:]) for (path,) in paths_df.collect()
        ]
        unmatched_df = keys.rows_outside(
            replace(self, files=affected_files).read(table)
        )
        return Write(table, unmatched_df.union(df.to(table.schema)), affected_files)


class CommitError(RuntimeError):
    """Raised when a commit cannot be published."""


class Store:
    """A set of tables stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str, tables: Sequence[Table]):
        self.spark = spark
        self.root = Folder(spark, root)
        self.tables = tables

    def snapshot(self) -> Snapshot:
        """Return a consistent snapshot of all tables at the latest version, completing any pending file moves."""
        while version := self._latest_version():
            manifest = self._marker(version)
            if not self.root.exists(f"{PUBLISHED}/{version:010d}/moved"):
                self.move_files(version, manifest)
            files = [
                file
                for table in self.tables
                for file in self.root.matches(f"{table.name}/*/*/*.parquet")
            ]
            if not self._is_published(version + 1):
                return Snapshot(
                    self.spark,
                    self.root.path,
                    version,
                    files,
                    manifest["added"],
                    manifest["marks"],
                )
        return Snapshot(self.spark, self.root.path)

    def read(
        self, table: Table, periods: Collection[Period] | None = None
    ) -> DataFrame:
        return self.snapshot().read(table, periods)

    def commit(
        self,
        build_actions: Callable[[Snapshot], Sequence[Write | ProgressMarker]],
        mark: ProgressMarker | None = None,
        verify: Callable[[Snapshot], None] | None = None,
    ) -> Snapshot:
        """Commit the writes (one per table) and markers that ``build_actions`` returns for the current snapshot.

        This is a no-op if the store has already reached ``mark``. ``verify`` receives the staged snapshot and can
        abort the commit by raising. Writers within one application are serialized by a lock; if another
        application commits first, the actions are rebuilt and the commit is retried.
        """
        with _folder_write_locks[self.root.path]:
            for _ in range(MAX_PUBLISH_ATTEMPTS):
                snapshot = self.snapshot()
                if mark and snapshot.has_reached(mark):
                    return snapshot
                if new_snapshot := self._try_to_publish(
                    snapshot, [*build_actions(snapshot), mark], verify
                ):
                    return new_snapshot
        raise CommitError(f"other jobs kept changing {self.root.path} first")

    def write_table(self, write: Write, staging_dir: Folder) -> list[str]:
        """Write one table's rows to the staging directory and return the files created."""
        table = write.table
        sort_cols = [*PERIOD_KEYS, *write.table.key]
        df = write.rows.to(table.schema)
        df = df if write.clustered else df.repartitionByRange(*sort_cols)
        writer = df.sortWithinPartitions(*sort_cols).write.option(
            "maxRecordsPerFile", table.rows_per_file
        )
        writer.parquet(staging_dir / table.name, partitionBy=PERIOD_KEYS)
        return staging_dir.matches(f"{table.name}/*/*/*.parquet")

    def move_files(self, version: int, manifest: Mapping) -> None:
        """Apply a manifest's file moves idempotently. Its first table's files are removed first and added last."""
        self.root.move(
            manifest["removed"], source=".", target=f"{SUPERSEDED}/{version:010d}"
        )
        # Move a new table or partition directory as a whole rather than file by file.
        exists = cache(self.root.exists)
        path_prefixes = [
            accumulate(file.split("/"), "{}/{}".format)
            for file in reversed(manifest["added"])
        ]
        new_paths = dict.fromkeys(
            next(filterfalse(exists, prefixes), None) for prefixes in path_prefixes
        )
        self.root.move(
            list(filter(None, new_paths)), source=manifest["stage"], target="."
        )
        self.root.make(f"{PUBLISHED}/{version:010d}/moved")

    def _try_to_publish(
        self, snapshot: Snapshot, actions: Sequence, verify: Callable | None
    ) -> Snapshot | None:
        staging_path = f"{STAGED}/{uuid.uuid4().hex}"
        version = snapshot.version + 1
        staging_dir = Folder(self.spark, self.root / staging_path)
        writes = [action for action in actions if isinstance(action, Write)]
        added = sum(
            run_concurrently(
                self.spark,
                [partial(self.write_table, write, staging_dir) for write in writes],
            ),
            [],
        )
        removed = [file for write in writes for file in write.replaces]
        marks = {
            **snapshot.marks,
            **dict(action for action in actions if isinstance(action, ProgressMarker)),
        }
        if verify:
            verify(Snapshot(self.spark, staging_dir.path, files=added, marks=marks))

        manifest = {
            "stage": staging_path,
            "added": added,
            "removed": removed,
            "marks": marks,
        }
        staging_dir.create("draft/marker.json", json.dumps(manifest).encode())
        # A rename never overwrites a non-empty directory, so only one job can claim the version.
        self.root.rename(f"{staging_path}/draft", f"{PUBLISHED}/{version:010d}")
        if self._marker(version)["stage"] != staging_path:
            return None
        self.move_files(version, manifest)
        return replace(
            snapshot,
            version=version,
            files=[*{*snapshot.files} - {*removed}, *added],
            added=added,
            marks=marks,
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            version, step = (
                (version + step, step * 2)
                if self._is_published(version + step)
                else (version, step // 2)
            )
        return version

    def _is_published(self, version: int) -> bool:
        return self.root.exists(f"{PUBLISHED}/{version:010d}/marker.json")

    def _marker(self, version: int) -> dict:
        return json.loads(
            self.root.read_text(f"{PUBLISHED}/{version:010d}/marker.json")
        )


def _parse_partition_period(file: str) -> Period:
    partition_values = [segment.split("=")[1] for segment in file.split("/")[1:3]]
    return Period(
        *[
            int(value) if value.lstrip("-").isdigit() else None
            for value in partition_values
        ]
    )
