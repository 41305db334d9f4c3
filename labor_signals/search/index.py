"""Inverted search index, stored as three Parquet tables that are written and committed together.

    articles    text, filter attributes, word count and optional embedding of each article
    entries     one row per word and article, with filter attributes denormalized to avoid a join
    blocks      article counts and score-bound statistics per word and article length bucket

A rebuild produces a single segment of these tables, and each append adds another. Small segments
are merged in tiers. Embeddings are tagged with their model, and appends must use the same model.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labor_signals.functions.text import words
from labor_signals.marts.news import ARTICLE_KEY, is_from_forum
from labor_signals.models.identity import require_same_model
from labor_signals.operators.incremental import filter_not_in_table
from labor_signals.operators.joins import join_key_statistics
from labor_signals.storage.folders import DURABLE_WRITE_OPTIONS, write_folder
from labor_signals.storage.warehouse import Warehouse, coalesce_by_size

INDEX_TABLE = "search_index"

_ENTRIES_SCHEMA = """word string, article_id string, occurrences bigint, article_length bigint,
    category string, is_forum boolean, published_at timestamp_ntz"""
_BLOCKS_SCHEMA = """word string, block bigint, article_count bigint, occurrences bigint,
    last_published_at timestamp_ntz, most_occurrences bigint, shortest bigint"""

# An article id repeats for each of its words. A dictionary page large enough for all ids in a row
# group makes the entries table four times smaller.
_ENTRY_WRITE_OPTIONS = {
    **DURABLE_WRITE_OPTIONS,
    "parquet.dictionary.page.size": 64 * 2**20,
}

# Approximate number of words per sorted run, which a task sorts in memory.
RUN_WORDS = 500_000
_ENTRIES_PER_BATCH = 50_000

# Parquet falls back to plain encoding unless the dictionary saves space on the first page (20,000
# rows). Ids and timestamps rarely repeat within a page of a full run, so each task starts with a
# short run.
_FIRST_RUN_WORDS = 20_000


@dataclass(frozen=True)
class IndexTables:
    """A snapshot of the three index tables, which isolates a search from concurrent rebuilds."""

    spark: SparkSession
    segments: Sequence[str]

    @cached_property
    def articles(self) -> DataFrame:
        """All indexed articles, including those with no words."""
        return self.spark.read.parquet(*self._paths("articles"))

    @cached_property
    def entries(self) -> DataFrame:
        """The postings: one row per word and article that contains it."""
        return self.spark.read.schema(_ENTRIES_SCHEMA).parquet(*self._paths("entries"))

    @cached_property
    def blocks(self) -> DataFrame:
        """Counts, max term frequency and min article length per segment, word and `block`."""
        return self.spark.read.schema(_BLOCKS_SCHEMA).parquet(*self._paths("blocks"))

    @cached_property
    def words(self) -> DataFrame:
        """Per-word statistics: `article_count`, total `occurrences` and `last_published_at`."""
        return self.blocks.groupBy("word").agg(
            F.sum("article_count").alias("article_count"),
            F.sum("occurrences").alias("occurrences"),
            F.max("last_published_at").alias("last_published_at"),
        )

    def entries_with_counts(self) -> DataFrame:
        """Join the entries with each word's document frequency, `article_count`.

        The count is not stored in the entries, because every append would have to rewrite them.
        """
        counts = self.words.select("word", "article_count")
        entries = self.entries.select(
            "word", "article_id", "occurrences", "article_length"
        )
        return join_key_statistics(entries, counts, "word", frequency="article_count")

    def _paths(self, table: str) -> list[str]:
        return [f"{segment}/{table}" for segment in self.segments]


class SearchIndex:
    """Reads and writes the headline search index in a warehouse."""

    def __init__(self, warehouse: Warehouse, name: str = INDEX_TABLE):
        self._warehouse = warehouse
        self._name = name

    def read(self) -> IndexTables:
        """Return a snapshot of the current index."""
        segments = self._warehouse.folders(self._name)
        if not segments:
            raise LookupError(f"there is no search index in {self._warehouse.root}")
        return IndexTables(self._warehouse.spark, segments)

    def rebuild(self, classified: DataFrame) -> IndexTables:
        """Rebuild the index from these articles. Semantic search requires an `embedding` column."""
        self._write_segment(classified, replace=True)
        return self.read()

    def add_unseen(
        self, articles: DataFrame, enrich: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append the articles that are not yet indexed. Only those are passed to `enrich`."""
        warehouse = self._warehouse
        new_rows = enrich(
            filter_not_in_table(
                warehouse, self._name, articles, ARTICLE_KEY, part="articles"
            )
        )
        if warehouse.exists(self._name):
            new_rows = require_same_model(self.read().articles, new_rows)
        self._write_segment(new_rows, replace=False)
        while small_segments := warehouse.mergeable_folders(self._name):
            merged = IndexTables(warehouse.spark, small_segments).articles
            self._write_segment(
                coalesce_by_size(merged, small_segments), replace=small_segments
            )

    def compact(self) -> IndexTables:
        """Merge all segments into one without rescoring any articles."""
        return self.rebuild(self.read().articles.hint("rebalance"))

    def _write_segment(
        self, classified: DataFrame, replace: bool | Sequence[str]
    ) -> None:
        length = F.array_size(words("full_text")).cast("bigint")
        with_length = classified.withColumn("article_length", length)
        with self._warehouse.new_folder(self._name, replace) as segment:
            articles = write_folder(
                with_length, f"{segment}/articles", DURABLE_WRITE_OPTIONS
            ).read()
            entries = write_folder(
                _build_entries(articles), f"{segment}/entries", _ENTRY_WRITE_OPTIONS
            )
            write_folder(_compute_block_stats(entries.read()), f"{segment}/blocks")


def length_block() -> Column:
    """Return an entry's `block`, a bucket in which article lengths differ by less than 10%."""
    return F.floor(8 * F.log2("article_length")).alias("block")


def cluster_by_article(entries: DataFrame) -> DataFrame:
    """Cluster entries by article within each partition. Expects entries in their stored order.

    In word order, ids do not repeat in nearby rows, so they compress poorly when the rows are
    written or transferred. Only about two runs are held in memory at a time.
    """
    return entries.mapInArrow(
        partial(_cluster_batches_by_article, 2 * RUN_WORDS), entries.schema
    )


def _cluster_batches_by_article(
    most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries in _coalesce_batches(batches, len, most, most):
        order = pc.array_sort_indices(entries["article_id"].dictionary_encode().indices)
        for start in range(0, len(order), _ENTRIES_PER_BATCH):
            yield entries.take(order.slice(start, _ENTRIES_PER_BATCH))


def _build_entries(articles: DataFrame) -> DataFrame:
    """Build the entries without a shuffle by counting words within each article's row.

    Each file consists of runs sorted by word, so a search can skip pages that lack its terms. A
    run is sorted in memory and has few enough articles for Parquet to dictionary-encode their ids.
    Sorting a whole partition would spill to disk and store every id in full.
    """
    tokenized = articles.filter("article_length > 0").select(
        words("full_text").alias("words"),
        "article_id",
        "article_length",
        "category",
        is_from_forum().alias("is_forum"),
        F.col("published_at").cast("timestamp_ntz"),
    )
    return tokenized.mapInArrow(partial(_iter_sorted_runs, RUN_WORDS), _ENTRIES_SCHEMA)


def _iter_sorted_runs(
    run_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_words(batch: pa.RecordBatch) -> int:
        return pc.sum(batch["article_length"], min_count=0).as_py()

    for articles in _coalesce_batches(
        batches, count_words, min(_FIRST_RUN_WORDS, run_words), run_words
    ):
        yield from _build_sorted_run(articles)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], int],
    first: int,
    target_size: int,
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach size `first`, then `target_size` for later outputs."""
    buffer, size, threshold = [], 0, first
    for batch in batches:
        buffer.append(batch)
        size += size_fn(batch)
        if size >= threshold:
            yield pa.concat_batches(buffer)
            buffer, size, threshold = [], 0, target_size
    if size:
        yield pa.concat_batches(buffer)


def _build_sorted_run(articles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    tokens = articles["words"].flatten().dictionary_encode()
    order = pc.array_sort_indices(tokens.dictionary).to_numpy()
    ranks = np.argsort(order)[tokens.indices.to_numpy()]
    article_indices = pc.list_parent_indices(articles["words"]).to_numpy()
    pairs, occurrences = np.unique(
        ranks * len(articles) + article_indices, return_counts=True
    )
    attributes = articles.drop_columns("words")
    for start in range(0, len(pairs), _ENTRIES_PER_BATCH):
        chunk = slice(start, start + _ENTRIES_PER_BATCH)
        rank, article_idx = np.divmod(pairs[chunk], len(articles))
        entries = attributes.take(article_idx).add_column(
            0, "word", tokens.dictionary.take(order[rank])
        )
        yield entries.add_column(2, "occurrences", pa.array(occurrences[chunk]))


def _compute_block_stats(entries: DataFrame) -> DataFrame:
    return entries.groupBy("word", length_block()).agg(
        F.count("*").alias("article_count"),
        F.sum("occurrences").alias("occurrences"),
        F.max("published_at").alias("last_published_at"),
        F.max("occurrences").alias("most_occurrences"),
        F.min("article_length").alias("shortest"),
    )
