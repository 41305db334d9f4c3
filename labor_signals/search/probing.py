"""Filtered approximate nearest neighbour search over the vector index.

For each request, the best cosine similarity in each inverted list is estimated as the list's mean
similarity plus several standard deviations (Bruch et al., 2024), capped by its bounding box. Lists
are probed in descending order of that estimate, over a few rounds, while the estimate exceeds the
score of the request's k-th best eligible article. A request with a selective filter therefore keeps
probing until it has k articles or has scanned all eligible ones.

Probe rounds read only quantized codes and filter attributes. Full vectors and text are read for a
small candidate set, which is reranked by exact cosine similarity.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.functions.arrays import dot_product
from labor_signals.models.scorers import Scorer
from labor_signals.operators.matrices import (
    to_list_array,
    to_matrix,
    to_normalized_matrix,
)
from labor_signals.operators.neighbours import TopKSearch, exact_neighbours
from labor_signals.operators.ranking import order_by_score, top_k_per_group
from labor_signals.search.filters import eligibility_mask, filter_attributes
from labor_signals.search.quantizer import decode
from labor_signals.search.ranking import (
    HITS_PER_REQUEST,
    validate_article_columns,
    embed_requests,
)
from labor_signals.search.vector_index import MAX_LISTS, SUMMARY_STATS, VectorTables
from labor_signals.storage.folders import MaterializedRows, materialize

# The estimate for a list of m vectors is PROBE_FACTOR * (1 + ln m) standard deviations above its mean.
PROBE_FACTOR = 1.25
CANDIDATES_PER_HIT = 4

# Round boundaries, as fractions of a request's ranked lists. The k-th score is updated after each round.
_PROBE_ROUND_FRACTIONS = (0, 1 / 32, 1 / 6, 1)
_MAX_ESTIMATES_PER_BATCH = 2**21


def approx_semantic_hits(
    index: VectorTables,
    requests: DataFrame,
    scorer: Scorer,
    k: int = HITS_PER_REQUEST,
    columns: Sequence[str] = (),
    probe_factor: float = PROBE_FACTOR,
) -> DataFrame:
    """Return the approximate top k eligible articles per request, with exact cosine scores.

    Requests with no words are skipped, and fewer than k hits are returned only if fewer articles
    are eligible. A higher `probe_factor` reads more lists and improves recall. Raises an error if
    `scorer` is not the one that embedded the articles.
    """
    output_columns = validate_article_columns(columns)
    queries = materialize(embed_requests(requests, index.codewords, scorer), "requests")
    candidates = _find_candidates(index, queries.read(), k, probe_factor)
    articles = index.articles(_collect_distinct_lists(candidates.read().select("list")))
    query_vectors = queries.join_side().select(
        "request_id", F.col("embedding").alias("wanted")
    )
    scored = (
        articles.join(candidates.join_side().drop("score"), ["list", "article_id"])
        .join(query_vectors, "request_id")
        .select(
            "request_id",
            "article_id",
            _cosine_similarity("wanted", "embedding"),
            *output_columns
        )
    )
    hits = top_k_per_group(scored, ["request_id"], order_by_score("article_id"), k)
    return hits.select("request_id", "rank", *scored.columns[1:])


def _find_candidates(
    index: VectorTables, queries: DataFrame, k: int, probe_factor: float
) -> MaterializedRows:
    """Find each request's top eligible articles by quantized score: `list`, `article_id`, `score`."""
    summaries = index.spark.sparkContext.broadcast(
        index.lists.toArrow().sort_by("list")
    )
    num_candidates = CANDIDATES_PER_HIT * k
    codewords = _codewords_by_segment(index)
    search = _QuantizedSearch(
        "request_id", "article_id", num_candidates, eligibility_mask, codewords
    )
    candidates = None
    with_threshold = queries.withColumn("to_beat", F.lit(None).cast("double"))
    for fractions in pairwise(_PROBE_ROUND_FRACTIONS):
        probe_plan = _with_probe_lists(
            with_threshold, summaries, fractions, probe_factor
        )
        probes = materialize(probe_plan, "probes").read()
        list_ids = _collect_distinct_lists(probes.select(F.explode("lists")))
        if candidates is not None and not list_ids:
            continue
        codes = index.articles(list_ids).select(
            "article_id", "list", *filter_attributes(), F.col("code").alias("embedding")
        )
        hits = exact_neighbours(probes, codes, search)
        hits = (
            hits
            if candidates is None
            else search.merge(hits.union(candidates.read()).drop("rank"))
        )
        candidates = materialize(hits, "candidates")
        kth_scores = (
            candidates.read()
            .filter(F.col("rank") == k)
            .selectExpr("request_id", "score as to_beat")
        )
        with_threshold = queries.join(kth_scores, "request_id", "left")
    return candidates


def _with_probe_lists(
    requests: DataFrame,
    summaries: Broadcast,
    fractions: tuple[float, float],
    probe_factor: float,
) -> DataFrame:
    """Add the `lists` to probe in this round, dropping requests that have none.

    A list is probed if its rank falls within `fractions` and its estimated score exceeds `to_beat`.
    """

    def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = summaries.value
        start, stop = (int(np.ceil(fraction * len(lists))) for fraction in fractions)
        for batch in batches if stop > start else ():
            for chunk in pa.table(batch).to_batches(
                max(_MAX_ESTIMATES_PER_BATCH // len(lists), 1)
            ):
                estimates = _estimate_list_scores(pa.table(chunk), lists, probe_factor)
                round_indices = np.argsort(-estimates, axis=1, kind="stable")[
                    :, start:stop
                ]
                threshold = chunk["to_beat"].fill_null(-np.inf).to_numpy()[:, None]
                should_probe = (
                    np.take_along_axis(estimates, round_indices, axis=1) > threshold
                )
                list_ids = map(
                    np.compress, should_probe, lists["list"].to_numpy()[round_indices]
                )
                probes = chunk.append_column(
                    "lists", pa.array(list_ids, pa.list_(pa.int32()))
                )
                yield probes.filter(should_probe.any(axis=1))

    schema = requests.withColumn("lists", F.lit(None).cast("array<int>")).schema
    return requests.mapInArrow(plan_probes, schema)


def _estimate_list_scores(
    requests: pa.Table, lists: pa.Table, probe_factor: float
) -> np.ndarray:
    """Estimate best scores as a (requests, lists) matrix, with -inf where filters exclude a list."""
    queries = to_normalized_matrix(requests["embedding"])
    mean, variance, minimum, maximum = (
        to_matrix(lists[name]).T for name in SUMMARY_STATS
    )
    num_stddevs = probe_factor * (1 + np.log(lists["size"].to_numpy()))
    estimate = queries @ mean + num_stddevs * np.sqrt(queries**2 @ variance)
    upper_bound = np.maximum(queries, 0) @ maximum + np.minimum(queries, 0) @ minimum

    def apply_outer(op: np.ufunc, request_col: str, list_col: str) -> np.ndarray:
        return op.outer(requests[request_col].to_numpy(), lists[list_col].to_numpy())

    list_categories = list(map(frozenset, lists["categories"].to_pylist()))
    category_mask = [
        [
            allowed is None or not categories.isdisjoint(allowed)
            for categories in list_categories
        ]
        for allowed in requests["categories"].to_pylist()
    ]
    forum_mask = apply_outer(np.logical_and, "wants_forum", "has_forum")
    eligible = (
        np.array(category_mask)
        & (forum_mask | apply_outer(np.logical_and, "wants_press", "has_press"))
        & apply_outer(np.less_equal, "date_from", "last_day")
        & apply_outer(np.greater_equal, "date_to", "first_day")
        & (requests["date_from"].to_numpy() <= requests["date_to"].to_numpy())[:, None]
    )
    return np.where(eligible, np.minimum(estimate, upper_bound), -np.inf)


@dataclass(frozen=True)
class _QuantizedSearch(TopKSearch):
    """Top-k search that scores each list's codes against only the requests that probe it."""

    codewords: dict[int, np.ndarray] = field(default_factory=dict)

    def best_in_block(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        base_search = TopKSearch(self.query_id, self.item_id, self.k, self.admits)
        probed_lists = pc.list_flatten(queries["lists"]).to_numpy()
        query_indices = pc.list_parent_indices(queries["lists"]).to_numpy()
        hits = [base_search.best_in_block(queries, items.slice(0, 0))]
        for list_id in np.intersect1d(probed_lists, items["list"].to_numpy()).tolist():
            members = items.filter(pc.equal(items["list"], list_id))
            codes = np.frombuffer(b"".join(members["embedding"].to_numpy()), np.uint8)
            vectors = decode(
                codes.reshape(len(members), -1), self.codewords[list_id // MAX_LISTS]
            )
            decoded = members.drop("embedding").append_column(
                "embedding", to_list_array(vectors)
            )
            hits.append(
                base_search.best_in_block(
                    queries.take(query_indices[probed_lists == list_id]), decoded
                )
            )
        return pa.concat_tables(hits).combine_chunks()


def _codewords_by_segment(index: VectorTables) -> dict[int, np.ndarray]:
    codewords = index.codewords.toArrow().sort_by("code")
    return {
        segment: to_matrix(
            codewords.filter(pc.equal(codewords["segment"], segment))["embedding"]
        )
        for segment in pc.unique(codewords["segment"]).to_pylist()
    }


def _collect_distinct_lists(df: DataFrame) -> list[int]:
    return [list_id for (list_id,) in df.distinct().collect()]


def _cosine_similarity(left: str, right: str) -> Column:
    norm_product = F.sqrt(dot_product(left, left) * dot_product(right, right))
    return F.zeroifnull(F.try_divide(dot_product(left, right), norm_product)).alias(
        "score"
    )
