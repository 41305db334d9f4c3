"""Write-once Parquet folders, and the shared scratch space for intermediate results."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterable, Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# A materialized result is broadcast only if it is within both limits.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 2**20

# Write options for durable tables. zstd compresses text and IDs far better than the default codec.
DURABLE_WRITE_OPTIONS = {"compression": "zstd"}

_scratch_lock = threading.Lock()


class Folder:
    """Hadoop FileSystem wrapper for the few folder operations that Spark's API does not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def subfolders(self) -> list[str]:
        """Return the sorted names of non-hidden subfolders, using a single listing.

        Assumes that the folder contains only subfolders.
        """
        statuses = self._files.globStatus(self._new_path(self._path, "*"))
        # Concatenate the paths in the JVM; fetching them individually costs several Py4J calls each.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has_file(self, name: str) -> bool:
        """Return whether the named file exists in the folder."""
        return self._files.exists(self._new_path(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of the files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def write_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file in the folder by writing and renaming a temporary file."""
        temp_path = self._new_path(self._path, f"{name}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content)
        self._rename(temp_path, self._new_path(self._path, name))

    def read_file(self, name: str) -> bytes:
        """Return the contents of a small file in the folder."""
        with closing(self._files.open(self._new_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes())

    def move_to(self, path: str) -> None:
        """Move the folder to an unused path on the same file system."""
        target = self._new_path(path)
        self._files.mkdirs(target.getParent())
        self._rename(self._path, target)

    def _rename(self, source: JavaObject, target: JavaObject) -> None:
        if not self._files.rename(source, target):
            raise OSError(f"could not move {source} to {target}")


@dataclass(frozen=True)
class MaterializedRows:
    """A handle to a DataFrame materialized in its own Parquet folder."""

    spark: SparkSession
    path: str
    schema: StructType

    @cached_property
    def count(self) -> int:
        """The row count, which Spark reads from the Parquet footers."""
        return self.read().count()

    def read(self) -> DataFrame:
        """Read the materialized rows."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def is_small(self) -> bool:
        """Return whether the data is small enough to broadcast.

        Parquet can compress strings and arrays heavily, so the uncompressed size is checked too.
        """
        if Folder(self.spark, self.path).size() > BROADCAST_MAX_BYTES:
            return False
        row_count, uncompressed_bytes = self._unpacked_size
        return (
            row_count <= BROADCAST_MAX_ROWS
            and uncompressed_bytes <= BROADCAST_MAX_BYTES
        )

    def join_side(self) -> DataFrame:
        """Read the rows for a join: with a broadcast hint if small, otherwise for a shuffle join."""
        return F.broadcast(self.read()) if self.is_small() else self.read()

    @cached_property
    def _unpacked_size(self) -> tuple[int, int]:
        row_bytes = sum(
            _estimate_bytes(F.col(f"`{field.name}`"), field.dataType)
            for field in self.schema
        )
        return tuple(
            self.read().agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first()
        )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's in-memory size: an 8-byte slot plus any variable-length data."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            slot_bytes,
        )
    if isinstance(kind, ArrayType):
        element_type = kind.elementType
        array_bytes = F.aggregate(
            value, slot_bytes, lambda acc, x: acc + _estimate_bytes(x, element_type)
        )
        return F.coalesce(array_bytes, slot_bytes)
    if isinstance(kind, (StringType, BinaryType)):
        return slot_bytes + F.zeroifnull(F.octet_length(value))
    return slot_bytes


def paths_exceed_size(
    spark: SparkSession, paths: Iterable[str], max_bytes: int
) -> bool:
    """Return whether the total size of the files under `paths` exceeds `max_bytes`."""
    return any(
        total > max_bytes
        for total in accumulate(Folder(spark, path).size() for path in paths)
    )


def input_exceeds_size(rows: DataFrame, max_bytes: int) -> bool:
    """Return whether the total size of the DataFrame's input files exceeds `max_bytes`."""
    return paths_exceed_size(
        rows.sparkSession, map(unquote, rows.inputFiles()), max_bytes
    )


def write_folder(
    rows: DataFrame, path: str, options: Mapping[str, object] | None = None
) -> MaterializedRows:
    """Write the rows to a new Parquet folder."""
    rows.write.options(**options or {}).parquet(path)
    return MaterializedRows(rows.sparkSession, path, rows.schema)


def materialize(rows: DataFrame, label: str) -> MaterializedRows:
    """Compute the rows once and write them to shared scratch space, which survives executor loss."""
    return write_folder(rows, new_scratch_path(rows.sparkSession, label))


def materialize_compressed(rows: DataFrame, label: str) -> MaterializedRows:
    """Materialize the rows with the durable tables' codec, which suits text- or ID-heavy data."""
    return write_folder(
        rows, new_scratch_path(rows.sparkSession, label), DURABLE_WRITE_OPTIONS
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder configured by `spark.checkpoint.dir`."""
    return f"{_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _scratch_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="labor-signals-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()
