"""Rank indexed articles for a table of search requests. Filters always apply before the limit.

Ranking reads only ids, filter attributes, word entries and embeddings. The requested article
`columns` are joined to the top-k hits afterwards and never affect the ranks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.concurrency import run_concurrently
from labor_signals.functions.text import words
from labor_signals.models.identity import require_same_model
from labor_signals.models.scorers import KEYWORD_SCORER, Scorer
from labor_signals.operators.neighbours import TopKSearch, exact_neighbours
from labor_signals.operators.ranking import order_by_score, top_k_per_group
from labor_signals.search.bm25 import PRUNING_THRESHOLD, score_top_candidates
from labor_signals.search.filters import (
    eligibility_mask,
    filter_attributes,
    with_filter_columns,
    pushdown_filter,
)
from labor_signals.search.index import IndexTables
from labor_signals.storage.folders import BROADCAST_MAX_ROWS

HITS_PER_REQUEST = 20
ARTICLE_COLUMNS = (
    "full_text",
    "category",
    "published_at",
    "source_name",
    "ai_causal_flag",
)

# Smoothing constant that limits the weight of the top ranks in reciprocal rank fusion.
RRF_RANK_CONSTANT = 60

_HIT_COLUMNS = ("request_id", "rank", "article_id")


def keyword_hits(
    index: IndexTables,
    requests: DataFrame,
    k: int = HITS_PER_REQUEST,
    columns: Sequence[str] = (),
    prune_above: int = PRUNING_THRESHOLD,
) -> DataFrame:
    """Return each request's top k eligible articles by BM25. Pruning never changes the result."""
    scores = score_top_candidates(index, requests, k, prune_above).scores
    hits = top_k_per_group(scores, ["request_id"], order_by_score("article_id"), k)
    return _join_article_columns(
        hits.select(*_HIT_COLUMNS, "score"), requests, k, index.articles, columns
    )


def semantic_hits(
    embedded: DataFrame,
    requests: DataFrame,
    scorer: Scorer = KEYWORD_SCORER,
    k: int = HITS_PER_REQUEST,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return each request's top k eligible articles by cosine similarity.

    Raises an error if `scorer` is not the one that embedded the articles.
    """
    queries = embed_requests(requests, embedded, scorer)
    prefiltered = embedded.filter(pushdown_filter(requests))
    corpus = prefiltered.select("article_id", *filter_attributes(), "embedding")
    hits = exact_neighbours(
        queries, corpus, TopKSearch("request_id", "article_id", k, eligibility_mask)
    )
    return _join_article_columns(
        hits.select(*_HIT_COLUMNS, "score"), requests, k, embedded, columns
    )


def hybrid_hits(
    index: IndexTables,
    requests: DataFrame,
    scorer: Scorer = KEYWORD_SCORER,
    k: int = HITS_PER_REQUEST,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Combine keyword and semantic hits using reciprocal rank fusion (Cormack et al., 2009)."""
    keyword, semantic = run_concurrently(
        requests.sparkSession,
        lambda: keyword_hits(index, requests, k),
        lambda: semantic_hits(index.articles, requests, scorer, k),
    )
    key_columns = ["request_id", "article_id"]
    keyword_ranks = keyword.selectExpr(*key_columns, "rank", "rank as keyword_rank")
    semantic_ranks = semantic.selectExpr(*key_columns, "rank", "rank as semantic_rank")
    ranks = keyword_ranks.unionByName(semantic_ranks, allowMissingColumns=True)
    candidates = ranks.groupBy(key_columns).agg(
        F.max("keyword_rank").alias("keyword_rank"),
        F.max("semantic_rank").alias("semantic_rank"),
        F.sum(1 / (RRF_RANK_CONSTANT + F.col("rank"))).alias("score"),
    )
    fused = top_k_per_group(
        candidates, ["request_id"], order_by_score("article_id", decimals=9), k
    )
    hits = fused.select(*_HIT_COLUMNS, "keyword_rank", "semantic_rank", "score")
    return _join_article_columns(hits, requests, k, index.articles, columns)


def embed_requests(requests: DataFrame, stored: DataFrame, scorer: Scorer) -> DataFrame:
    """Embed requests with at least one word and add their filters. The model must match `stored`."""
    non_empty = with_filter_columns(requests).filter(
        F.array_size(words("query_text")) > 0
    )
    return require_same_model(stored, scorer.embed(non_empty, "query_text")).drop(
        "query_text"
    )


def validate_article_columns(columns: Sequence[str]) -> list[str]:
    """Deduplicate `columns`, raising ValueError for any that is not in `ARTICLE_COLUMNS`."""
    if unknown := set(columns) - set(ARTICLE_COLUMNS):
        raise ValueError(
            f"cannot return {sorted(unknown)}; choose among {ARTICLE_COLUMNS}"
        )
    return list(dict.fromkeys(columns))


def _join_article_columns(
    hits: DataFrame,
    requests: DataFrame,
    k: int,
    articles: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    if not (output_columns := validate_article_columns(columns)):
        return hits
    hinted_hits = (
        F.broadcast(hits) if requests.count() * k <= BROADCAST_MAX_ROWS else hits
    )
    return articles.join(hinted_hits, "article_id").select(
        *hits.columns, *output_columns
    )
