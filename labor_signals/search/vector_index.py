"""Persistent IVF-PQ index of article embeddings, partitioned so searches read only probed lists.

Each append writes a segment of three Parquet tables that are committed together:

    articles/list=<n>/    one inverted list's articles, with filter attributes, PQ code and embedding
    lists                 summary statistics of each list's unit vectors and filter attributes
    codewords             the PQ codebooks, tagged with the embedding model

Each segment has its own quantizer, fitted on a sample of at most `SAMPLES_PER_LIST` times
`MAX_LISTS` of its vectors, so topic drift in new articles never skews existing lists. Small
segments are merged in tiers and refitted without recomputing embeddings.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labor_signals.marts.news import ARTICLE_KEY, is_from_forum
from labor_signals.models.identity import (
    require_same_model,
    get_model_name,
    with_model_name,
)
from labor_signals.operators.incremental import filter_not_in_table
from labor_signals.operators.matrices import to_list_array, to_normalized_matrix
from labor_signals.operators.partitioning import bounded_sample
from labor_signals.operators.reshape import union_all
from labor_signals.search.quantizer import Quantizer
from labor_signals.storage.folders import materialize, write_folder
from labor_signals.storage.warehouse import Warehouse

VECTOR_INDEX_TABLE = "vector_index"

# A segment of n vectors has sqrt(n) lists, capped at this number.
MAX_LISTS = 2_048
SAMPLES_PER_LIST = 32

SUMMARY_STATS = ("mean", "variance", "min", "max")

_ARTICLES_SCHEMA = """article_id string, full_text string, published_at timestamp_ntz, category string,
    source_name string, ai_causal_flag boolean, embedding array<float>, code binary, list int"""


@dataclass(frozen=True)
class VectorTables:
    """A snapshot of the index. List n of segment s has the global id s * `MAX_LISTS` + n."""

    spark: SparkSession
    segments: Sequence[str]

    @cached_property
    def codewords(self) -> DataFrame:
        """The decoded `embedding` per `segment` and `code`, using that code in every subspace."""
        return union_all(self._per_segment("codewords", "segment", F.lit))

    @cached_property
    def lists(self) -> DataFrame:
        """One row per `list`: `size`, `SUMMARY_STATS`, `categories`, sources and date range."""
        return union_all(self._per_segment("lists", "list", _global_list_number))

    def articles(self, list_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the articles in the given lists (default: all), without listing other partitions."""
        segment_dfs = []
        for segment_id, segment in enumerate(self.segments):
            base_path = f"{segment}/articles"
            locations = (divmod(list_id, MAX_LISTS) for list_id in list_ids or ())
            paths = [
                f"{base_path}/list={local_id}"
                for seg_id, local_id in locations
                if seg_id == segment_id
            ]
            reader = self.spark.read.schema(_ARTICLES_SCHEMA).option(
                "basePath", base_path
            )
            df = reader.parquet(*([base_path] if list_ids is None else paths))
            segment_dfs.append(df.withColumn("list", _global_list_number(segment_id)))
        return with_model_name(union_all(segment_dfs), get_model_name(self.codewords))

    def _per_segment(
        self, table: str, column: str, value_fn: Callable[[int], Column]
    ) -> Iterable[DataFrame]:
        for segment_id, segment in enumerate(self.segments):
            yield self.spark.read.parquet(f"{segment}/{table}").withColumn(
                column, value_fn(segment_id)
            )


class VectorIndex:
    """Reads and writes the vector index in a warehouse."""

    def __init__(self, warehouse: Warehouse, name: str = VECTOR_INDEX_TABLE):
        self._warehouse = warehouse
        self._name = name

    def read(self) -> VectorTables:
        """Return a snapshot of the current index."""
        segments = self._warehouse.folders(self._name)
        if not segments:
            raise LookupError(f"there is no vector index in {self._warehouse.root}")
        return VectorTables(self._warehouse.spark, segments)

    def add_unseen(
        self,
        articles: DataFrame,
        embed: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> int:
        """Append the articles that are not yet indexed and return their count.

        Only those are passed to `embed`, which must return the columns of `news_embeddings`. Raises
        an error if the embedding model differs from that of the existing index.
        """
        warehouse = self._warehouse
        exists = self._warehouse.exists(self._name)
        new_rows = embed(
            filter_not_in_table(
                warehouse, self._name, articles, ARTICLE_KEY, part="articles"
            )
        )
        if exists:
            new_rows = require_same_model(self.read().codewords, new_rows)
        added = materialize(new_rows, "embedded")
        if added.count or not exists:
            self._write_segment(added.read(), added.count, replace=False)
        while small_segments := warehouse.mergeable_folders(self._name):
            self._rewrite(small_segments, replace=small_segments)
        return added.count

    def compact(self) -> VectorTables:
        """Merge all segments into one."""
        self._rewrite(self.read().segments, replace=True)
        return self.read()

    def _rewrite(self, segments: Sequence[str], replace: bool | Sequence[str]) -> None:
        articles = (
            VectorTables(self._warehouse.spark, segments)
            .articles()
            .drop("code", "list")
        )
        self._write_segment(articles, articles.count(), replace)

    def _write_segment(
        self, embedded: DataFrame, count: int, replace: bool | Sequence[str]
    ) -> None:
        spark = embedded.sparkSession
        quantizer = _fit_quantizer(embedded, count)
        encoded = embedded.withColumn("place", _quantize_embedding(quantizer)).select(
            *embedded.columns, "place.*"
        )
        codebook = quantizer.codewords
        codewords = pa.table(
            {"code": np.arange(len(codebook)), "embedding": to_list_array(codebook)}
        )
        codewords_df = with_model_name(
            spark.createDataFrame(codewords), get_model_name(embedded)
        )
        with self._warehouse.new_folder(self._name, replace) as segment:
            encoded.hint("rebalance", "list").write.partitionBy("list").parquet(
                f"{segment}/articles"
            )
            articles = spark.read.schema(_ARTICLES_SCHEMA).parquet(
                f"{segment}/articles"
            )
            write_folder(_compute_list_summaries(articles), f"{segment}/lists")
            write_folder(codewords_df.coalesce(1), f"{segment}/codewords")


def _global_list_number(segment: int) -> Column:
    return F.col("list") + segment * MAX_LISTS


def _fit_quantizer(embedded: DataFrame, count: int) -> Quantizer:
    if count == 0:
        return Quantizer(*[np.empty((0, 0), np.float32)] * 2)
    num_lists = min(math.isqrt(count), MAX_LISTS)
    sample = bounded_sample(
        embedded, count, SAMPLES_PER_LIST * num_lists, F.xxhash64("article_id")
    )
    return Quantizer.fit(
        to_normalized_matrix(sample.select("embedding").toArrow()["embedding"]),
        num_lists,
    )


def _quantize_embedding(quantizer: Quantizer) -> Column:
    @F.arrow_udf("struct<code: binary, list: int>")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        list_ids, codes = quantizer.encode(to_normalized_matrix(vectors))
        as_bytes = codes.view(f"V{codes.shape[1]}").ravel()
        packed = pa.array(as_bytes.tolist(), pa.binary())
        return pa.StructArray.from_arrays(
            [packed, list_ids.astype(np.int32)], ["code", "list"]
        )

    return encode_vectors("embedding")


def _compute_list_summaries(articles: DataFrame) -> DataFrame:
    vectors = articles.withColumn("vector", array_to_vector(F.col("embedding")))
    normalized = Normalizer(inputCol="vector", outputCol="unit").transform(vectors)
    summaries = normalized.groupBy("list").agg(
        F.count("*").alias("size"),
        Summarizer.metrics(*SUMMARY_STATS).summary(F.col("unit")).alias("spread"),
        F.collect_set("category").alias("categories"),
        F.bool_or(is_from_forum()).alias("has_forum"),
        F.bool_or(~is_from_forum()).alias("has_press"),
        F.to_date(F.min("published_at")).alias("first_day"),
        F.to_date(F.max("published_at")).alias("last_day"),
    )
    stat_columns = {
        name: vector_to_array(F.col("spread")[name], "float32")
        for name in SUMMARY_STATS
    }
    return summaries.withColumns(stat_columns).drop("spread")
