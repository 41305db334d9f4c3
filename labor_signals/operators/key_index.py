"""Look up which keys exist in a large table without scanning its key columns.

The index is a side table of segments, each covering some of the table's appends:

    keys/bucket=<n>/    the keys, hash-partitioned into buckets
    filter/             a blocked Bloom filter of the keys (Putze et al., 2007), one block per row

A batch is first joined with the Bloom filters, which take about three bytes per stored key. Only
buckets with a filter match are then read for the exact check. New keys therefore read almost no
buckets, and a recently added key reads one bucket of a small, recent segment.

The table remains the source of truth. Data appended since the last `update` is scanned directly,
and the index is ignored if the table has been overwritten. Any job can therefore stop at any point,
and jobs that are unaware of the index can safely write to the table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labor_signals.operators.reshape import union_all
from labor_signals.storage.folders import (
    MaterializedRows,
    paths_exceed_size,
    write_folder,
)
from labor_signals.storage.warehouse import CommitMetadata, Warehouse

# A block is four 64-bit words, and a key sets three bits in each. At this load, the false positive
# rate is about 1 in 10,000.
_FILTER_WORD_COLUMNS = ("w0", "w1", "w2", "w3")
_KEYS_PER_BLOCK = 10
_FILTER_SCHEMA = f"bucket int, block int, {', '.join(f'{word} long' for word in _FILTER_WORD_COLUMNS)}"
# Small row groups let the reader skip the filter blocks of buckets that a batch does not touch.
_FILTER_WRITE_OPTIONS = {"parquet.block.size": 2**20}


@dataclass(frozen=True)
class _Segment:
    """An index segment: its path, number of buckets, and number of filter blocks per bucket."""

    path: str
    buckets: int
    blocks: int

    def bucket_of(self, key: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(self.buckets)).cast("int").alias("bucket")

    def bits_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the bucket, filter block and bit masks for each key."""
        hashes = (
            F.xxhash64(F.lit(salt), *keys_df.columns).alias(salt)
            for salt in ("block", *_FILTER_WORD_COLUMNS)
        )
        masks = {
            word: " | ".join(
                f"shiftleft(1L, int(({word} >> {shift}) & 63))" for shift in (0, 6, 12)
            )
            for word in _FILTER_WORD_COLUMNS
        }
        return keys_df.select(self.bucket_of(keys_df.columns), *hashes).selectExpr(
            "bucket",
            f"int(pmod(block, {self.blocks})) as block",
            *(f"{mask} as {word}" for word, mask in masks.items()),
        )


class KeyIndex:
    """An index on the `key` columns of a warehouse table. Null is treated as a regular key value.

    If each folder of the table holds several datasets, `part` names the one containing the keys.
    """

    def __init__(
        self, warehouse: Warehouse, table: str, key: StructType, part: str = ""
    ):
        self._warehouse = warehouse
        self._table = table
        self._key = key
        self._part = part
        self._name = f"key_indexes/{table}-{'-'.join(key.names)}"

    def exists(self) -> bool:
        """Return whether any of the table's current rows are indexed."""
        return self._indexed_through() is not None

    def update(self, min_bytes: int = 0) -> None:
        """Index the data appended since the last update, if its size exceeds `min_bytes`."""
        warehouse = self._warehouse
        indexed_version = self._indexed_through()
        metadata = {
            "base": warehouse.base_version(self._table),
            "to": warehouse.version(self._table),
        }
        appended_paths = self._paths_since(indexed_version)
        if not paths_exceed_size(warehouse.spark, appended_paths, min_bytes):
            return
        self._write_segment(
            self._read(appended_paths), indexed_version is None, metadata
        )
        while paths_to_compact := warehouse.mergeable_folders(self._name):
            self._write_segment(
                self._read([f"{path}/keys" for path in paths_to_compact]),
                paths_to_compact,
                metadata,
            )

    def stored_keys(self) -> DataFrame:
        """Return the key of every row in the table."""
        return self._read(self._paths_since(None))

    def keys_to_check(self, lookup_keys: MaterializedRows) -> DataFrame:
        """Return candidate stored keys, including every one that matches `lookup_keys`.

        `lookup_keys` must be small enough to broadcast.
        """
        indexed_version = self._indexed_through()
        bucket_paths = (
            [] if indexed_version is None else self._suspect_buckets(lookup_keys)
        )
        return self._read([*bucket_paths, *self._paths_since(indexed_version)])

    def _suspect_buckets(self, lookup_keys: MaterializedRows) -> list[str]:
        warehouse = self._warehouse
        layouts = zip(
            warehouse.folders(self._name), warehouse.notes(self._name, history=False)
        )
        segments = [
            _Segment(path, metadata["buckets"], metadata["blocks"])
            for path, metadata in layouts
        ]
        matches_df = union_all(
            self._passing(segment, lookup_keys) for segment in segments
        )
        return [
            f"{path}/keys/bucket={bucket}"
            for path, bucket in matches_df.distinct().collect()
        ]

    def _passing(self, segment: _Segment, lookup_keys: MaterializedRows) -> DataFrame:
        """Return the segment path and bucket for each lookup key that matches the Bloom filter."""
        probes_df = segment.bits_of(lookup_keys.read())
        blocks_df = lookup_keys.spark.read.schema(_FILTER_SCHEMA).parquet(
            f"{segment.path}/filter"
        )
        if lookup_keys.count < segment.buckets:
            probed_buckets = [
                bucket for (bucket,) in probes_df.select("bucket").collect()
            ]
            blocks_df = blocks_df.filter(F.col("bucket").isin(probed_buckets))
        all_bits_set = " and ".join(
            f"(held.{word} & asked.{word}) = asked.{word}"
            for word in _FILTER_WORD_COLUMNS
        )
        joined_df = blocks_df.alias("held").join(
            F.broadcast(probes_df).alias("asked"), ["bucket", "block"]
        )
        return joined_df.filter(all_bits_set).select(
            F.lit(segment.path).alias("path"), "bucket"
        )

    def _write_segment(
        self,
        keys_df: DataFrame,
        replace: bool | Sequence[str],
        metadata: CommitMetadata,
    ) -> None:
        # The file count and the keys read per lookup both grow with the square root of the key count.
        num_keys = max(keys_df.count(), 1)
        num_buckets = math.ceil(math.sqrt(num_keys) / 4)
        layout = {
            "buckets": num_buckets,
            "blocks": math.ceil(num_keys / num_buckets / _KEYS_PER_BLOCK),
        }
        with self._warehouse.new_folder(self._name, replace, metadata | layout) as path:
            segment = _Segment(path, **layout)
            bucketed_df = keys_df.distinct().select(
                "*", segment.bucket_of(keys_df.columns)
            )
            bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
                f"{path}/keys"
            )
            grouped_bits = segment.bits_of(self._read([f"{path}/keys"])).groupBy(
                "bucket", "block"
            )
            blocks_df = grouped_bits.agg(
                *(F.bit_or(word).alias(word) for word in _FILTER_WORD_COLUMNS)
            )
            sorted_df = blocks_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", "block"
            )
            write_folder(sorted_df, f"{path}/filter", _FILTER_WRITE_OPTIONS)

    def _indexed_through(self) -> int | None:
        metadata = self._warehouse.last_note(self._name)
        is_current = metadata.get("base") == self._warehouse.base_version(self._table)
        return metadata["to"] if is_current else None

    def _paths_since(self, version: int | None) -> list[str]:
        return [
            f"{path}/{self._part}"
            for path in self._warehouse.paths(self._table, version)
        ]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        reader = self._warehouse.spark.read.schema(self._key)
        return reader.option("recursiveFileLookup", True).parquet(*paths)
