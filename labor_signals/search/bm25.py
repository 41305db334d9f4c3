"""BM25 scoring (Robertson and Zaragoza, 2009) of the top-k candidate articles for each request.

Common terms have long posting lists, and few of those postings affect the top k. Large searches
are therefore pruned with block-max MaxScore (Turtle and Flood, 1995; Ding and Suel, 2011), using
three joins:

1. Score the most promising blocks. The k-th highest partial score is a lower bound on the score of
   the k-th hit, and serves as the pruning threshold.
2. In each block, mark as *optional* (non-essential) the lowest-scoring terms whose upper bounds sum
   to less than the threshold: an article matching only those cannot reach the top k. Score only
   the postings of the essential terms.
3. Look up the optional terms for the candidates that could still reach the threshold with them.

Blocks group articles of similar length, so all postings of an article fall in the same block and
the per-block upper bounds are tight. The top k results are identical to exhaustive scoring.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labor_signals.functions.text import distinct_words
from labor_signals.operators.joins import join_lookup
from labor_signals.operators.ranking import SCORE_DECIMALS, top_k_per_group
from labor_signals.operators.reshape import union_all
from labor_signals.operators.sieve import Sieve, key_hash
from labor_signals.search.filters import is_eligible, with_filter_columns
from labor_signals.search.index import IndexTables, length_block
from labor_signals.storage.folders import (
    MaterializedRows,
    materialize,
    materialize_compressed,
)

# Up to this many postings across all requests, exhaustive scoring is faster than pruning.
PRUNING_THRESHOLD = 2_000_000

# Seed budget for estimating the score threshold: a fraction of the request's postings, with a
# minimum number of postings per requested hit.
_SEED_SHARE, _SEEDS_PER_HIT = 0.05, 10

# Maximum number of query terms to push down as a filter on the postings scan.
_MAX_PUSHED_WORDS = 2_000

# A score this far below the k-th highest cannot tie with it after rounding.
_SCORE_TOLERANCE = 2 * 10**-SCORE_DECIMALS

_REQUEST_ARTICLE_KEY = ["request_id", "article_id"]
_ENTRY_KEY = ["word", "article_id"]


@dataclass(frozen=True)
class MatchScores:
    """Total `scores` per request and candidate article, and one `scored` row per scored posting."""

    scores: DataFrame
    scored: DataFrame


def score_top_candidates(
    index: IndexTables,
    requests_df: DataFrame,
    k: int,
    prune_above: int = PRUNING_THRESHOLD,
) -> MatchScores:
    """Score a superset of each request's top k eligible articles, including ties."""
    terms = materialize(_build_query_terms(index, requests_df), "search-terms")
    postings_df, blocks = index.entries, index.blocks
    collected_terms = (
        terms.read().select("word", "article_count").take(_MAX_PUSHED_WORDS + 1)
    )
    if len(collected_terms) <= _MAX_PUSHED_WORDS:
        is_query_term = F.col("word").isin(*{word for word, _ in collected_terms})
        postings_df = postings_df.filter(is_query_term)
        blocks = blocks.filter(is_query_term)
        if sum(count for _, count in collected_terms) <= prune_above:
            scored_df = _score_entries(postings_df, terms, "word")
            return MatchScores(
                _sum_scores(scored_df), scored_df.select(_REQUEST_ARTICLE_KEY)
            )
    return _score_with_pruning(postings_df, _compute_upper_bounds(terms, blocks), k)


def _build_query_terms(index: IndexTables, requests_df: DataFrame) -> DataFrame:
    """Return one row per request and indexed query term, with the corpus statistics for BM25."""
    query_terms_df = with_filter_columns(requests_df).withColumn(
        "word", F.explode(distinct_words("query_text"))
    )
    indexed_terms_df = query_terms_df.drop("query_text").join(
        index.words.select("word", "article_count"), "word"
    )
    non_matching_count = index.articles.agg(F.count("*")).scalar() - F.col(
        "article_count"
    )
    return indexed_terms_df.filter("date_from <= date_to").withColumns(
        {
            "rarity": F.log1p(
                (non_matching_count + 0.5) / (F.col("article_count") + 0.5)
            ),
            "mean_length": index.articles.agg(F.avg("article_length")).scalar(),
        }
    )


def _bm25_term_score(term_freq: str, length: str) -> Column:
    # Standard BM25 parameters: k1 for term frequency saturation, b for length normalization.
    k1, b = 1.2, 0.75
    length_norm = k1 * (1 - b + b * F.col(length) / F.col("mean_length"))
    return F.col("rarity") * (
        (k1 + 1) * F.col(term_freq) / (F.col(term_freq) + length_norm)
    )


def _score_entries(
    postings_df: DataFrame, wanted: MaterializedRows, key: str
) -> DataFrame:
    matched_df = join_lookup(postings_df, wanted, key, spread_by="article_id").filter(
        is_eligible()
    )
    return matched_df.withColumn(
        "score", _bm25_term_score("occurrences", "article_length")
    )


def _sum_scores(scored_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    return scored_df.groupBy(*_REQUEST_ARTICLE_KEY, *extra_group_cols).agg(
        F.sum("score").alias("score")
    )


def _compute_upper_bounds(terms: MaterializedRows, blocks: DataFrame) -> DataFrame:
    """Compute score upper bounds per request and `cell`, a (word, block) pair.

    `bound` is the term's upper bound in the block; `ceiling` sums those bounds over the block.
    """
    cells_df = blocks.groupBy("word", "block").agg(
        F.sum("article_count").alias("entries"),
        F.max("most_occurrences").alias("most_occurrences"),
        F.min("shortest").alias("shortest"),
    )
    bounds_df = (
        cells_df.join(terms.join_side(), "word")
        .withColumn("bound", _bm25_term_score("most_occurrences", "shortest"))
        .withColumn(
            "ceiling", F.sum("bound").over(Window.partitionBy("request_id", "block"))
        )
        .withColumn("cell", F.struct("word", "block"))
    )
    return materialize(bounds_df.drop("word"), "search-cells").read()


def _select_seed_cells(cells_df: DataFrame, k: int) -> DataFrame:
    """Select each request's top cells (best for rare terms) and top blocks (best for the rest)."""
    request_window = Window.partitionBy("request_id")
    budget = F.greatest(
        F.sum("entries").over(request_window) * _SEED_SHARE, F.lit(_SEEDS_PER_HIT * k)
    )

    def is_within_budget(order_col: str) -> Column:
        running_total = F.sum("entries").over(
            request_window.orderBy(F.desc(order_col), "block", "cell")
        )
        return running_total - F.col("entries") < budget

    flagged_df = cells_df.withColumn(
        "is_seed", is_within_budget("bound") | is_within_budget("ceiling")
    )
    return flagged_df.filter("is_seed")


def _score_with_pruning(
    postings_df: DataFrame, cells_df: DataFrame, k: int
) -> MatchScores:
    postings_df = postings_df.withColumn("cell", F.struct("word", length_block()))
    seed_scores_df = _score_entries(
        postings_df,
        materialize(_select_seed_cells(cells_df, k), "search-seeds"),
        "cell",
    )
    top_k_df = top_k_per_group(
        _sum_scores(seed_scores_df), ["request_id"], [F.desc("score")], k
    )
    thresholds_df = top_k_df.filter(F.col("rank") == k).select(
        "request_id", (F.col("score") - _SCORE_TOLERANCE).alias("threshold")
    )

    block_window = Window.partitionBy("request_id", "block")
    is_optional = F.sum("bound").over(block_window.orderBy("bound", "cell")) < F.col(
        "threshold"
    )
    classified_df = (
        cells_df.join(thresholds_df, "request_id", "left")
        .fillna({"threshold": 0.0})
        .filter("ceiling >= threshold")
        .withColumn("is_optional", is_optional)
        .withColumn(
            "slack", F.sum(F.expr("if(is_optional, bound, 0)")).over(block_window)
        )
        .withColumn("needed", F.col("threshold") - F.col("slack"))
    )
    classified_df = materialize(classified_df, "search-cells").read()
    essential_cells = materialize(
        classified_df.filter("not is_optional"), "search-cells"
    )
    essential_scores_df = _score_entries(postings_df, essential_cells, "cell")
    partial_scores_df = _sum_scores(essential_scores_df, "block", "needed").filter(
        "score >= needed"
    )
    candidates_df = materialize_compressed(partial_scores_df, "contenders").read()

    optional_cells_df = classified_df.filter("is_optional").select(
        "request_id", "cell.*", "rarity", "mean_length"
    )
    lookups_df = candidates_df.select(*_REQUEST_ARTICLE_KEY, "block").join(
        optional_cells_df, ["request_id", "block"]
    )
    matched_df = _lookup_entries(
        postings_df, materialize_compressed(lookups_df, "lookups")
    )
    optional_scores_df = matched_df.select(
        *_REQUEST_ARTICLE_KEY,
        _bm25_term_score("occurrences", "article_length").alias("score"),
    )
    scores_df = _sum_scores(
        candidates_df.select(optional_scores_df.columns).union(optional_scores_df)
    )
    return MatchScores(
        scores_df,
        union_all(
            df.select(_REQUEST_ARTICLE_KEY)
            for df in (seed_scores_df, essential_scores_df, optional_scores_df)
        ),
    )


def _lookup_entries(postings_df: DataFrame, lookups: MaterializedRows) -> DataFrame:
    """Inner join the lookups to their postings.

    Optional terms are the common ones, with long posting lists. If the lookups are too large to
    broadcast, the postings are pre-filtered by join key so that few unmatched rows are shuffled.
    """
    if not lookups.is_small():
        key_filter = Sieve.of(
            lookups.read().select(key_hash(_ENTRY_KEY)), lookups.count
        )
        postings_df = key_filter.caught(postings_df, _ENTRY_KEY)
    return postings_df.join(lookups.join_side(), _ENTRY_KEY)
