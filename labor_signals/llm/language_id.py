"""Language identification by cross-parsing entropy.

Each language is modelled by a labelled reference text, indexed by a suffix automaton. A document is
greedily parsed into the longest phrases that occur in the reference. Encoding a phrase costs about
log2 of the reference length in bits, which makes references of different lengths comparable. The
language with the lowest total cost is the prediction.

Some language always has the lowest cost, even for text in an unknown language. A block of text
therefore contributes to the score only if no other language matches it better and it *fits*: its
phrase rate must be closer to that of held-out text in the predicted language than to that of random
characters.
"""

import logging
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from labor_signals.llm.documents import unpack_doc
from labor_signals.llm.suffix_automata import Blocks, CrossParser, build_automaton_edges
from labor_signals.llm.texts import (
    Words,
    flatten_to_bytes,
    map_texts,
    build_translation_table,
)
from labor_signals.operators.joins import join_lookup
from labor_signals.storage.folders import MaterializedRows, materialize

UNDETERMINED = "und"
SAMPLE_DOCS = 200
REFERENCE_CHARS = 32_000
GROUP_BYTES = 2**27
MIN_SCORE = 0.5

_LETTER_PATTERN = r"\p{L}"
_ASCII_NON_LETTERS = "".join(
    chr(code) for code in range(128) if chr(code) not in string.ascii_letters
)
_RANDOM_BASELINE_CHARS = 4_096
# The assumed minimum ratio of the random-text phrase rate to the in-language rate, and the weight of
# that prior in bytes. The prior matters when a reference is too short for a reliable estimate.
_LEAST_CONTRAST, _ASSUMED_BYTES = 1.25, 256

_MODEL_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "length": pa.int64(),
        "own_rate": pa.float64(),
        "random_rate": pa.float64(),
        "bytes": pa.int64(),
        "edges": pa.binary(),
    }
)
# `best` is a text's lowest-cost language in a group, with per-block `costs` in bits and per-block
# `fits` as fractions of the text. `least` is each block's minimum cost across the group.
_PREDICTION_TYPE = """struct<
    best: struct<bits: double, lang: string, costs: array<double>, fits: array<double>>,
    least: array<double>>"""

log = logging.getLogger(__name__)


def train_language_models(
    labelled_df: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    reference_chars: int = REFERENCE_CHARS,
) -> MaterializedRows:
    """Train and materialize one model per `lang` from a sample of labelled rows containing a letter.

    Each reference text concatenates excerpts from at most `sample_docs` documents, sampled by hash,
    up to about `reference_chars` characters. Using many short excerpts limits the impact of
    mislabelled documents. Any number of labels is supported, including zero.
    """
    sample_hash = F.xxhash64("doc_id", "text").alias("lot")
    valid_df = labelled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    label_counts = materialize(
        valid_df.groupBy("lang").agg(F.count("*").alias("size")), "label-sizes"
    )
    with_counts_df = join_lookup(
        valid_df.select("lang", "text", sample_hash),
        label_counts,
        "lang",
        spread_by="lot",
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sampled_df = with_counts_df.where(F.pmod("lot", "size") < 2 * sample_docs)
    sampled_df = sampled_df.withColumn("rank", rank).where(F.col("rank") <= sample_docs)
    excerpt_chars = F.ceil(reference_chars / F.least("size", F.lit(sample_docs))).cast(
        "int"
    )
    start = (
        F.pmod(
            F.hash("lot"), F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
        )
        + 1
    )
    excerpts = F.sort_array(F.collect_list(F.substring("text", start, excerpt_chars)))
    references_df = sampled_df.groupBy("lang").agg(
        F.array_join(excerpts, " ").alias("text")
    )
    return materialize(
        references_df.mapInArrow(_build_models, from_arrow_schema(_MODEL_SCHEMA)),
        "languages",
    )


def identify_languages(
    docs_df: DataFrame, languages: MaterializedRows, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Add each document's predicted language, `lang_pred`, and its confidence `score`.

    Prediction uses only the full text, lowercased and stripped of ASCII digits and punctuation. The
    score, from 0 to 1, estimates the fraction of the text that matches the predicted language; it
    is near 0 for another script, an unknown language or gibberish. Ties go to the first label in
    code point order. The result is `und` with score 0 if the text is null or has no letters, or if
    there are no models. Rows are processed independently, so ids may be null or duplicated, and
    empty input gives empty output. All rows and columns are preserved, except that existing
    `lang_pred` and `score` columns are overwritten.

    Each task holds about `group_bytes` of automata at a time. Larger model sets are split into
    groups, with one pass over the documents per group. Grouping does not affect the result.
    """
    preceding_bytes = F.sum("bytes").over(Window.orderBy("lang")) - F.col("bytes")
    lang_groups_df = languages.read().select(
        "lang", F.floor(preceding_bytes / group_bytes).alias("group")
    )
    group_bounds = (
        lang_groups_df.groupBy("group").agg(F.min("lang"), F.max("lang")).collect()
    )
    group_filters = [
        F.col("lang").between(lower, upper) for _, lower, upper in group_bounds
    ] or [F.lit(False)]

    first_pred, *other_preds = (
        _prediction_column(languages.read().where(cond)) for cond in group_filters
    )
    predictions_df = (
        docs_df.select(F.struct("*").alias("doc"))
        .withColumn("new", first_pred)
        .select("doc", "new.*")
    )
    for pred in other_preds:
        combined_df = (
            materialize(predictions_df, "identified").read().withColumn("new", pred)
        )
        min_costs = F.zip_with("least", "new.least", lambda a, b: F.least(a, b))
        predictions_df = combined_df.select(
            "doc", F.least("best", "new.best").alias("best"), min_costs.alias("least")
        )
    likelihood_ratios = F.zip_with(
        "least", "best.costs", lambda min_cost, cost: F.pow(2, min_cost - cost)
    )
    block_scores = F.zip_with(
        likelihood_ratios, "best.fits", lambda ratio, fit: ratio * fit
    )
    score = F.least(
        F.aggregate(block_scores, F.lit(0.0), lambda acc, x: acc + x), F.lit(1.0)
    )
    return unpack_doc(predictions_df, lang_pred=F.col("best.lang"), score=score)


def filter_by_language(
    docs_df: DataFrame,
    languages: MaterializedRows,
    min_score: float = MIN_SCORE,
    wanted: list[str] | None = None,
) -> DataFrame:
    """Keep documents that score at least `min_score` in a `wanted` language (any by default).

    Columns are unchanged, except that a missing `lang` is filled with the prediction. If no models
    were trained, log a warning and keep every document whose text contains a letter.
    """
    if languages.count == 0:
        log.warning(
            "no document has both a language label and a letter, so none is rejected"
        )
        return docs_df.where(F.col("text").rlike(_LETTER_PATTERN))
    predictions_df = identify_languages(
        docs_df.select(F.struct("*").alias("doc"), "text"), languages
    )
    is_accepted = (F.col("score") > 0) & (F.col("score") >= min_score)
    if wanted is not None:
        is_accepted &= F.col("lang_pred").isin(wanted)
    return unpack_doc(
        predictions_df.where(is_accepted), lang=F.coalesce("doc.lang", "lang_pred")
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of the lowercased words, each followed by a space, and the text offsets."""
    words = Words.of(pc.utf8_lower(texts), build_translation_table(_ASCII_NON_LETTERS))
    return words.data, words.starts[words.first]


def _build_models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, lang in enumerate(batch["lang"].to_pylist()):
            if reference := _normalize_texts(batch["text"][i : i + 1])[0].tobytes():
                edges = build_automaton_edges(reference)
                parser = CrossParser.of(edges)
                rates = _compute_baseline_rates(reference.decode(), parser)
                model = (
                    lang,
                    len(reference),
                    *rates,
                    parser.table.nbytes,
                    edges.tobytes(),
                )
                yield pa.record_batch(
                    [[value] for value in model], schema=_MODEL_SCHEMA
                )


def _compute_baseline_rates(reference: str, parser: CrossParser) -> tuple[float, float]:
    """Estimate the phrases per byte for held-out text in the language and for random characters."""

    def count_phrases_and_bytes(
        text: str, cross_parser: CrossParser
    ) -> tuple[int, int]:
        blocks = Blocks.of(*flatten_to_bytes(pa.array([text])))
        return cross_parser.count_phrases(blocks).sum(), blocks.lengths.sum()

    random_text = "".join(
        np.random.default_rng(0).choice(list(reference), _RANDOM_BASELINE_CHARS)
    )
    random_rate = np.divide(*count_phrases_and_bytes(random_text, parser))
    train_text = reference[: len(reference) * 3 // 4]
    holdout_text = reference[len(reference) * 3 // 4 :]
    n_phrases, n_bytes = count_phrases_and_bytes(
        holdout_text, CrossParser.of(build_automaton_edges(train_text.encode()))
    )
    in_language_rate = (n_phrases + _ASSUMED_BYTES * random_rate / _LEAST_CONTRAST) / (
        n_bytes + _ASSUMED_BYTES
    )
    return in_language_rate, max(random_rate, _LEAST_CONTRAST * in_language_rate)


def _prediction_column(languages: DataFrame) -> Column:
    """Broadcast the language models and return a `_PREDICTION_TYPE` column for `doc.text`."""
    broadcast_models = languages.sparkSession.sparkContext.broadcast(
        languages.toArrow().sort_by("lang")
    )

    def build_predictor() -> partial:
        edge_arrays = (
            np.frombuffer(buffer, np.int32)
            for buffer in broadcast_models.value["edges"].to_pylist()
        )
        parsers = [CrossParser.of(edges.reshape(-1, 3)) for edges in edge_arrays]
        return partial(_predict_batch, broadcast_models.value, parsers)

    return map_texts("doc.text", build_predictor, _PREDICTION_TYPE)


def _predict_batch(
    languages: pa.Table, parsers: list[CrossParser], texts: pa.Array
) -> pa.Array:
    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
    valid_indices = np.flatnonzero(
        has_letter.to_numpy(zero_copy_only=False) & bool(parsers)
    )
    blocks = Blocks.of(*_normalize_texts(texts.take(valid_indices)))
    block_to_text = valid_indices[np.cumsum(~blocks.continues) - 1]
    best_bits = np.full(len(texts), np.inf)
    best_langs = np.full(len(texts), UNDETERMINED, object)
    costs, fits, min_costs = np.full((3, len(block_to_text)), np.inf)
    for model, parser in zip(languages.drop("edges").to_pylist(), parsers):
        # A phrase is encoded as either a position in the reference or a literal byte.
        phrase_counts = parser.count_phrases(blocks)
        phrase_bits = np.log2(model["length"] + 256)
        bits = np.full(len(texts), np.inf)
        bits[valid_indices] = blocks.per_text(phrase_counts) * phrase_bits
        is_better = bits < best_bits
        best_bits[is_better], best_langs[is_better] = bits[is_better], model["lang"]

        # The last phrase is truncated by the end of the text, so count it as half a phrase.
        rates = (phrase_counts - ~blocks.continues / 2) / blocks.lengths
        similarity = (model["random_rate"] - rates) / (
            model["random_rate"] - model["own_rate"]
        )
        fits = np.where(
            is_better[block_to_text], np.clip(2 * similarity - 0.5, 0, 1), fits
        )
        costs = np.where(is_better[block_to_text], phrase_counts * phrase_bits, costs)
        min_costs = np.minimum(min_costs, phrase_counts * phrase_bits)

    fits = (
        fits
        * blocks.lengths
        / np.bincount(block_to_text, blocks.lengths)[block_to_text]
    )
    offsets = np.searchsorted(block_to_text, np.arange(len(texts) + 1)).astype(np.int32)
    costs, fits, min_costs = (
        pa.ListArray.from_arrays(offsets, values) for values in (costs, fits, min_costs)
    )
    best = [best_bits, pa.array(best_langs, pa.string()), costs, fits]
    best = pa.StructArray.from_arrays(best, ["bits", "lang", "costs", "fits"])
    return pa.StructArray.from_arrays([best, min_costs], ["best", "least"])
