"""Named Parquet tables with atomic writes.

Every write goes to a new folder and is committed by adding a marker file to it:

    <root>/<table>/00000001-full-<id>/     full snapshot: replaces all earlier versions
    <root>/<table>/00000002-more-<id>/     append
    <root>/<table>/00000010-from2-<id>/    compaction: merges and replaces versions 2 to 9
    <root>/<table>/00000011-cols-<id>/     schema change: appends rows and adopts their schema

Spark's own save modes are not enough for jobs that must be safe to interrupt: `overwrite` loses
the table if the job fails, and `append` can publish a killed job's partial output. Here nothing is
ever overwritten or deleted, so a table can be replaced from a query that reads it. Each table
supports only one writer at a time.

The marker holds the commit metadata (`note`), a small JSON object in which a job records its
progress. Data and progress are thus committed atomically.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from labor_signals.operators.reshape import conform_to_schema
from labor_signals.sources.tables import RAW_TABLES, read_table, table_path
from labor_signals.storage.folders import (
    DURABLE_WRITE_OPTIONS,
    Folder,
    MaterializedRows,
    new_scratch_path,
    write_folder,
)

CommitMetadata = dict[str, Any]

# Number of folders in one compaction tier that are merged into one folder of the next tier.
MERGE_FANOUT = 8

# Approximate target file size for merged folders.
_COMPACTED_FILE_BYTES = 32 * 2**20

_COMMIT_MARKER = "_COMMITTED"
_SCHEMA_CHANGE_KIND = "cols"
_SETTINGS_TABLE = "warehouse_settings"


class Warehouse:
    """A collection of versioned tables stored under `root`.

    With `seed_dir`, each raw table starts as a writable zero-copy clone of the one in that folder:
    the seed files are read in place, and only new rows are written under `root`. The warehouse
    persists its seed directory, which must not change afterwards.
    """

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seed_dir = self._remember_seed(seed_dir and str(seed_dir).rstrip("/"))
        self._known_schemas: dict[str, StructType] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, seed_dir: str | None = None) -> "Warehouse":
        """Create a warehouse in the cluster's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"), seed_dir)

    def create_raw_tables(self) -> None:
        """Create an empty table for each declared raw table that does not exist yet."""
        for table in RAW_TABLES:
            if not self.exists(table):
                self.append_staged(table, None)

    def exists(self, table: str) -> bool:
        """Return whether the table has been written or seeded."""
        return self._reads_seed(table, []) or self.version(table) > 0

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot; later writes do not affect the returned DataFrame."""
        folders = self.folders(table)
        if self._reads_seed(table, folders):
            seed_df = read_table(self.spark, self._seed_dir, RAW_TABLES[table])
            return (
                seed_df.union(self._read_folders(table, folders))
                if folders
                else seed_df
            )
        if not folders:
            raise LookupError(f"there is no table {table} in {self.root}")
        return self._read_folders(table, folders)

    def read_since(self, table: str, version: int) -> DataFrame:
        """Read the rows written after `version`, including older rows rewritten with them."""
        newer_paths = self.paths(table, version)
        return (
            self._read_folders(table, newer_paths)
            if newer_paths
            else self.read(table).limit(0)
        )

    def append(
        self, table: str, df: DataFrame, note: CommitMetadata | None = None
    ) -> MaterializedRows:
        """Append rows to the table, creating it if needed."""
        return self._write(table, df, False, note)

    def evolve(
        self, table: str, df: DataFrame, note: CommitMetadata | None = None
    ) -> MaterializedRows:
        """Append rows and evolve the table to their schema, without rewriting existing data.

        Existing rows are read with nulls for added columns. Dropped columns are never restored.
        """
        return self._write(table, df, _SCHEMA_CHANGE_KIND, note)

    def replace(
        self, table: str, df: DataFrame, note: CommitMetadata | None = None
    ) -> MaterializedRows:
        """Replace the table's contents. Readers see the old rows until the write commits."""
        return self._write(table, df, True, note)

    def compact(self, table: str) -> MaterializedRows:
        """Rewrite a table built from many small appends into evenly sized files."""
        return self.replace(
            table, self.read(table).hint("rebalance"), self.last_note(table)
        )

    def merge_appends(self, table: str) -> None:
        """Merge appended folders by tiered compaction. Must not overlap other writes to the table.

        Each row is rewritten once per tier, so both write amplification and the folder count grow
        logarithmically with the number of appends.
        """
        while folders := self.mergeable_folders(table):
            with self.new_folder(table, folders, self.last_note(table)) as path:
                write_folder(
                    coalesce_by_size(self._read_folders(table, folders), folders),
                    path,
                    DURABLE_WRITE_OPTIONS,
                )

    def mergeable_folders(self, table: str) -> list[str]:
        """Return the newest folders at or below a tier if there are at least `MERGE_FANOUT`, else []."""
        appends = list(
            takewhile(lambda path: not _defines_schema(path), self._live_folders(table))
        )
        for tier in sorted(set(map(_compaction_tier, appends))):
            candidates = list(
                takewhile(lambda path: _compaction_tier(path) <= tier, appends)
            )
            if len(candidates) >= MERGE_FANOUT:
                return candidates[::-1]
        return []

    def stage(self, df: DataFrame, partition_col: Column) -> dict[str, str]:
        """Stage rows in one job as partitions to append separately; return each partition's path."""
        path = f"{self.root}/_staged/{uuid.uuid4().hex}"
        partitioned_df = df.withColumn("piece", partition_col).hint(
            "rebalance", "piece"
        )
        partitioned_df.write.partitionBy("piece").parquet(path)
        names = Folder(self.spark, path).subfolders()
        return {name.removeprefix("piece="): f"{path}/{name}" for name in names}

    def append_staged(
        self, table: str, staged_path: str | None, note: CommitMetadata | None = None
    ) -> None:
        """Append a partition from `stage` without rewriting it; None makes an empty commit."""
        with self.new_folder(table, note=note) as path:
            if staged_path is not None:
                Folder(self.spark, staged_path).move_to(path)

    @contextmanager
    def new_folder(
        self,
        table: str,
        replace: bool | Sequence[str] = False,
        note: CommitMetadata | None = None,
    ) -> Iterator[str]:
        """Yield an unused path and commit it to the table if the block exits without an error.

        The commit can `replace` the whole table, or the folders returned by `mergeable_folders`.
        """
        if isinstance(replace, bool):
            kind = "full" if replace else "more"
        else:
            kind = (
                _SCHEMA_CHANGE_KIND
                if replace == _SCHEMA_CHANGE_KIND
                else f"from{_first_version(replace[0])}"
            )
        path = f"{self.root}/{table}/{self.version(table) + 1:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        yield path
        Folder(self.spark, path).write_file(
            _COMMIT_MARKER, json.dumps(note or {}).encode()
        )

    def folders(self, table: str) -> list[str]:
        """Return the folder paths of the current snapshot, oldest first."""
        return list(self._live_folders(table))[::-1]

    def paths(self, table: str, since: int | None = None) -> list[str]:
        """Return all data paths, including the seed, or only those written after version `since`."""
        folders = self.folders(table)
        if since is not None:
            return [path for path in folders if _version(path) > since]
        if self._reads_seed(table, folders):
            return [table_path(self._seed_dir, table), *folders]
        return folders

    def obsolete_folders(self, table: str) -> list[str]:
        """Return the paths of superseded and failed writes, for a retention job to delete.

        In-progress writes are excluded, but a query that started earlier may still be reading a
        superseded folder.
        """
        version = self.version(table)
        live_paths = set(self.folders(table))
        paths = [
            f"{self.root}/{table}/{name}" for name in self._home(table).subfolders()
        ]
        return [
            path
            for path in paths
            if path not in live_paths and _version(path) <= version
        ]

    def version(self, table: str) -> int:
        """Return the table version, which increases with every commit; 0 before the first."""
        return next(map(_version, self._live_folders(table)), 0)

    def base_version(self, table: str) -> int:
        """Return the version of the latest full snapshot, or 0 if there is none."""
        return next(
            map(_version, filter(_is_full_snapshot, self._live_folders(table))), 0
        )

    def notes(self, table: str, history: bool = True) -> list[CommitMetadata]:
        """Return commit metadata, oldest first; for live folders only if `history` is False."""
        table_dir = self._home(table)
        names = table_dir.subfolders() if history else map(_name, self.folders(table))
        markers = filter(
            table_dir.has_file, (f"{name}/{_COMMIT_MARKER}" for name in names)
        )
        return [json.loads(table_dir.read_file(marker)) for marker in markers]

    def last_note(self, table: str) -> CommitMetadata:
        """Return the metadata of the latest commit, or an empty dict if there is none."""
        latest_path = next(self._live_folders(table), None)
        return (
            json.loads(Folder(self.spark, latest_path).read_file(_COMMIT_MARKER))
            if latest_path
            else {}
        )

    def _remember_seed(self, seed_dir: str | None) -> str | None:
        """Persist or load the seed directory.

        A job that omitted the seed would otherwise rebuild the marts without their history.
        """
        stored_seed_dir = self.last_note(_SETTINGS_TABLE).get("seed_dir")
        if seed_dir is None or seed_dir == stored_seed_dir:
            return stored_seed_dir
        if stored_seed_dir is not None or any(map(self.version, RAW_TABLES)):
            raise ValueError(
                f"{self.root} is already in use, and was not seeded from {seed_dir}"
            )
        self.append_staged(_SETTINGS_TABLE, None, {"seed_dir": seed_dir})
        return seed_dir

    def _write(
        self,
        table: str,
        df: DataFrame,
        replace: bool | str,
        note: CommitMetadata | None,
    ) -> MaterializedRows:
        with self.new_folder(table, replace, note) as path:
            written = write_folder(df, path, DURABLE_WRITE_OPTIONS)
            self._known_schemas[path] = written.schema
        return written

    def _read_folders(self, table: str, folders: list[str]) -> DataFrame:
        raw_table = RAW_TABLES.get(table)
        schema = raw_table.schema if raw_table else self._known_schemas.get(folders[-1])
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        schema_change_index = max(
            (i for i, path in enumerate(folders) if _defines_schema(path)), default=0
        )
        df = reader.parquet(*folders[schema_change_index:])
        if older_folders := folders[:schema_change_index]:
            return df.union(
                conform_to_schema(
                    self._read_folders(table, older_folders), dict(df.dtypes)
                )
            )
        return df

    def _live_folders(self, table: str) -> Iterator[str]:
        """Yield the live folder paths, newest first. Superseded folders are skipped by name alone."""
        table_dir = self._home(table)
        replaced_from = math.inf
        for name in reversed(table_dir.subfolders()):
            if _version(name) < replaced_from and table_dir.has_file(
                f"{name}/{_COMMIT_MARKER}"
            ):
                yield f"{self.root}/{table}/{name}"
                if _is_full_snapshot(name):
                    return
                if _first_version(name) < _version(name):
                    replaced_from = _first_version(name)

    def _home(self, table: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{table}")

    def _reads_seed(self, table: str, folders: list[str]) -> bool:
        seed_replaced = bool(folders) and _is_full_snapshot(folders[0])
        return self._seed_dir is not None and table in RAW_TABLES and not seed_replaced


def coalesce_by_size(df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Coalesce `df` to a partition count based on the size of its source folders, without a shuffle."""
    total_bytes = sum(Folder(df.sparkSession, path).size() for path in folders)
    return df.coalesce(total_bytes // _COMPACTED_FILE_BYTES + 1)


def _name(path: str) -> str:
    return path.rpartition("/")[2]


def _version(path: str) -> int:
    return int(_name(path).split("-")[0])


def _is_full_snapshot(path: str) -> bool:
    return _name(path).split("-")[1] == "full"


def _defines_schema(path: str) -> bool:
    return _name(path).split("-")[1] in ("full", _SCHEMA_CHANGE_KIND)


def _first_version(path: str) -> int:
    """Return the version of the oldest append contained in the folder."""
    kind = _name(path).split("-")[1]
    return int(kind.removeprefix("from")) if kind.startswith("from") else _version(path)


def _compaction_tier(path: str) -> int:
    return int(math.log(_version(path) - _first_version(path) + 1, MERGE_FANOUT))
