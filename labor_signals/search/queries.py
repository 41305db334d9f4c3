"""Search queries over a data directory.

Headline searches read the index in the given `warehouse`. If none is given, they first build what
they need from the directory's headlines in a scratch warehouse. `columns` selects the article
columns to return, and `scorer` must be the one that produced the stored embeddings.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labor_signals.marts import news
from labor_signals.marts.build import BuildSettings, build_marts, read_mart
from labor_signals.marts.inputs import open_inputs
from labor_signals.models.fitted_embedding import FittedScorer
from labor_signals.models.offline import WordCountModel
from labor_signals.models.scorers import KEYWORD_SCORER, Scorer, TextModel, VectorScorer
from labor_signals.operators.neighbour_graph import SearchParams, build_neighbour_graph
from labor_signals.operators.neighbours import TopKSearch, exact_neighbours
from labor_signals.search.index import IndexTables, SearchIndex, cluster_by_article
from labor_signals.search.probing import approx_semantic_hits
from labor_signals.search.ranking import (
    ARTICLE_COLUMNS,
    HITS_PER_REQUEST,
    hybrid_hits,
    keyword_hits,
    semantic_hits,
)
from labor_signals.search.vector_index import VectorIndex
from labor_signals.search.vectors import mean_vectors, filter_valid_vectors
from labor_signals.sources.tables import (
    HEADLINE_LABELS,
    SEARCH_REQUESTS,
    SUPPLIED_VECTORS,
    read_table,
)
from labor_signals.storage.warehouse import Warehouse


def build_search_index(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    scorer: Scorer = KEYWORD_SCORER,
) -> DataFrame:
    """Rebuild the search index from all articles in `data_dir` and return its entries."""
    embedded = news.embed(open_inputs(spark, data_dir).classified(), scorer)
    index = SearchIndex(warehouse or Warehouse.scratch(spark))
    return cluster_by_article(index.rebuild(embedded).entries_with_counts())


def keyword_search(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    columns: Sequence[str] = ("full_text",),
) -> DataFrame:
    """Return the top 20 keyword matches for each saved search."""
    index = _open_index(spark, data_dir, warehouse, scorer=None)
    return keyword_hits(
        index, read_table(spark, data_dir, SEARCH_REQUESTS), columns=columns
    )


def pruned_keyword_search(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    columns: Sequence[str] = ("full_text",),
) -> DataFrame:
    """Run `keyword_search` with top-k pruning enabled regardless of index size."""
    index = _open_index(spark, data_dir, warehouse, scorer=None)
    requests = read_table(spark, data_dir, SEARCH_REQUESTS)
    return keyword_hits(index, requests, columns=columns, prune_above=0)


def semantic_search(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    scorer: Scorer = KEYWORD_SCORER,
    columns: Sequence[str] = ARTICLE_COLUMNS,
) -> DataFrame:
    """Return the top 20 articles by embedding similarity for each saved search."""
    if warehouse is None:
        embedded = news.embed(open_inputs(spark, data_dir).classified(), scorer)
        articles = Warehouse.scratch(spark).replace("news_embeddings", embedded).read()
    else:
        articles = SearchIndex(warehouse).read().articles
    requests = read_table(spark, data_dir, SEARCH_REQUESTS)
    return semantic_hits(articles, requests, scorer, columns=columns)


def indexed_semantic_search(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    scorer: Scorer = VectorScorer(WordCountModel),
    columns: Sequence[str] = ("full_text",),
    first_built_on: date = date(2025, 1, 1),
) -> DataFrame:
    """Build a vector index, append the articles loaded since, and run an approximate search."""
    index = VectorIndex(warehouse or Warehouse.scratch(spark))
    headlines = open_inputs(spark, data_dir).headlines()
    for snapshot in (headlines.filter(F.col("loaded_at") < first_built_on), headlines):
        classified = news.classify(news.get_first_versions(snapshot))
        index.add_unseen(classified, partial(news.embed, scorer=scorer))
    requests = read_table(spark, data_dir, SEARCH_REQUESTS)
    return approx_semantic_hits(index.read(), requests, scorer, columns=columns)


def paraphrase_search(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ARTICLE_COLUMNS
) -> DataFrame:
    """Run the saved searches with embeddings trained on the headlines, to match paraphrases."""
    labels = read_table(spark, data_dir, HEADLINE_LABELS)
    articles = open_inputs(spark, data_dir).articles()
    scorer = FittedScorer(Warehouse.scratch(spark)).train(articles, labels)
    return semantic_search(spark, data_dir, scorer=scorer, columns=columns)


def hybrid_search(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    scorer: Scorer = KEYWORD_SCORER,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Fuse the keyword and semantic rankings and return the top 20 for each saved search."""
    index = _open_index(spark, data_dir, warehouse, scorer)
    return hybrid_hits(
        index, read_table(spark, data_dir, SEARCH_REQUESTS), scorer, columns=columns
    )


def search_with_supplied_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    load_model: Callable[[], TextModel] = WordCountModel,
    columns: Sequence[str] = ARTICLE_COLUMNS,
    model_name: str | None = None,
) -> DataFrame:
    """Index the headlines and run the saved searches with a user-supplied embedding model.

    The model only needs an `embed` method; categories still come from the keyword rules. If a
    `warehouse` is given, only new articles are embedded, and a model mismatch raises an error.
    """
    warehouse = warehouse or Warehouse.scratch(spark, data_dir)
    scorer = VectorScorer(load_model, name=model_name)
    build_marts(warehouse, ["news_embeddings"], BuildSettings(scorer=scorer))
    SearchIndex(warehouse).rebuild(read_mart(warehouse, "news_embeddings"))
    hits = hybrid_search(spark, data_dir, warehouse, scorer, columns)
    return hits.drop("keyword_rank", "semantic_rank")


def vector_search(
    spark: SparkSession, data_dir: str, dimensions: int = 64, k: int = HITS_PER_REQUEST
) -> DataFrame:
    """Return the exact k nearest supplied vectors to each label's centroid."""
    vectors = filter_valid_vectors(
        read_table(spark, data_dir, SUPPLIED_VECTORS), dimensions
    )
    centroids = filter_valid_vectors(mean_vectors(vectors, "label"), dimensions)
    hits = exact_neighbours(
        centroids.withColumnRenamed("label", "query_label"),
        vectors.drop("label"),
        TopKSearch("query_label", "vec_id", k),
    )
    return hits.select("query_label", "rank", "vec_id", "score")


def approx_vector_search(
    spark: SparkSession,
    data_dir: str,
    dimensions: int = 64,
    k: int = HITS_PER_REQUEST,
    params: SearchParams = SearchParams(),
) -> DataFrame:
    """Return approximate nearest neighbours of each supplied vector, targeting `params.recall`."""
    vectors = filter_valid_vectors(
        read_table(spark, data_dir, SUPPLIED_VECTORS), dimensions
    )
    hits = build_neighbour_graph(vectors, "vec_id", k, params).hits
    return hits.select("query_id", "rank", "vec_id", "score")


def _open_index(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    scorer: Scorer | None,
) -> IndexTables:
    if warehouse is not None:
        return SearchIndex(warehouse).read()
    classified = open_inputs(spark, data_dir).classified()
    articles = classified if scorer is None else news.embed(classified, scorer)
    return SearchIndex(Warehouse.scratch(spark)).rebuild(articles)
