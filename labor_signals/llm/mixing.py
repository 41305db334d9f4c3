"""Mix sources to target weights using a sample balanced on word and document counts.

If a source's target is 1.3 times its size, each document is included once, plus an extra copy with
probability 0.3. Sampling the extra copies independently would miss the target by several long
documents. The cube method keeps the same inclusion probabilities and meets it almost exactly.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.llm import cube
from labor_signals.llm.documents import (
    DOC_KEY,
    replicate_documents,
    version,
    word_count,
)
from labor_signals.operators.joins import join_lookup
from labor_signals.operators.partitioning import Shards, add_row_positions
from labor_signals.storage.folders import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

BLOCK_DOCS = 4_096

_UNITS_SCHEMA = (
    "doc_id long, version long, stratum long, size long, whole long, chance double"
)


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using `default` for unlisted sources."""
    weight = F.lit(float(default))
    for name, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(name), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Assign weights by cycling `pattern` over the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked, _ = add_row_positions(sources, F.asc_nulls_last("source"))
        pattern_index = (F.col("position") % len(pattern)).cast("int")
        weight = F.get(F.lit([float(value) for value in pattern]), pattern_index)
        return ranked.withColumn("weight", weight).drop("position")

    return add_weights


def plan_mixture(
    docs: DataFrame,
    weights: WeightFunction,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return each row's document key, `source`, `size`, `source_size`, `target` and `copies`.

    Sizes are word counts, and the total budget is `volume` times their sum (see
    `compute_source_targets`). Each source is within half a document of its target. All documents
    in a source have the same probability of an extra copy, except the last few, which are rounded
    to fit the target. The result depends on the rows and the seed, not on row order or
    partitioning. Each task holds at most about `block_docs` sizes: the flight phase runs on each
    block independently, and only units with fractional probabilities are pooled.

    Null text or text without words has size 0. Null sources and null ids are treated as regular
    values. A source with no words gets no copies. Ties in size are broken by document key.
    Duplicate rows are counted separately, texts are never truncated, and other columns are ignored.
    Empty input returns no rows.
    """
    if block_docs < 2 * cube.LANDING_UNITS:
        raise ValueError(f"block_docs must be at least {2 * cube.LANDING_UNITS}")
    sizes = docs.select(
        F.col("doc_id").cast("long"),
        version("source"),
        "source",
        F.xxhash64("source").alias("stratum"),
        word_count("text").alias("size"),
    )
    sizes = materialize(sizes, "sizes").read()
    sources = sizes.groupBy("source", "stratum").agg(F.sum("size").alias("source_size"))
    targets = materialize(
        compute_source_targets(weights(sources), volume, max_copies), "targets"
    )

    sampling_rate = F.least(
        F.col("target") / F.greatest("source_size", F.lit(1)), F.lit(max_copies)
    )
    units = join_lookup(sizes.drop("source"), targets, "stratum", spread_by="doc_id")
    rate_columns = F.floor(sampling_rate).alias("whole"), (sampling_rate % 1).alias(
        "chance"
    )
    sampled = _sample_units(
        units.select(*DOC_KEY, "stratum", "size", *rate_columns), seed, block_docs
    )
    copies = (F.col("whole") + F.col("chance")).cast("long").alias("copies")
    with_targets = join_lookup(
        sampled, targets, "stratum", spread_by="doc_id", keys=sizes
    )
    return with_targets.select(
        *DOC_KEY, "source", "size", "source_size", "target", copies
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate documents according to a `plan_mixture` plan, preserving all columns and ids."""
    copy_counts = plan.groupBy(*DOC_KEY).agg(
        F.count("*").alias("rows"), F.sum("copies").alias("copies")
    )
    return replicate_documents(docs, copy_counts, "source")


def compute_source_targets(
    sources: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Add a `target` to each (`source_size`, `weight`) row, allocating `volume` times total size.

    Targets are proportional to the weights and capped at `max_copies` times the source's size. The
    excess is redistributed among uncapped sources until none exceeds its cap. Any budget that no
    source can absorb is left unallocated.
    """
    sources = materialize(sources, "sources").read()
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_copies)
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * volume - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38,18)"))).cast("double"),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = max(remaining_budget / uncapped_weight, scale)
        prev_num_capped = num_capped


def _sample_units(units: DataFrame, seed: int, block_docs: int) -> DataFrame:
    """Resolve each unit's inclusion probability (`chance`) to 0 or 1 by balanced sampling."""
    resolved = []
    while (shards := Shards.measure(units, "stratum", block_docs)).crowded.count:
        blocks = shards.deal(
            units.withColumn("lot", _sampling_hash(seed, len(resolved))), "lot", "block"
        )
        flight_result = materialize(
            _run_flight_phase(blocks, cube.run_flight_phase), "flight"
        ).read()
        resolved.append(flight_result.filter("chance IN (0, 1)"))
        units = flight_result.filter("chance NOT IN (0, 1)")
    blocks = units.withColumns(
        {"lot": _sampling_hash(seed, len(resolved)), "block": F.lit(0)}
    )
    return reduce(
        DataFrame.union, resolved, _run_flight_phase(blocks, cube.draw_balanced_sample)
    )


def _sampling_hash(seed: int, iteration: int) -> Column:
    return F.xxhash64(*DOC_KEY, F.lit(seed), F.lit(iteration))


def _run_flight_phase(blocks: DataFrame, sample_fn: Callable) -> DataFrame:
    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [(name, "descending") for name in ("size", "lot", "chance")]
        )
        rng = np.random.default_rng(block["lot"][0].as_py() % 2**64)
        probabilities = sample_fn(
            block["chance"].to_numpy(), block["size"].to_numpy(), rng
        )
        return block.select([*DOC_KEY, "stratum", "size", "whole"]).append_column(
            "chance", [probabilities]
        )

    return blocks.groupBy("stratum", "block").applyInArrow(sample_block, _UNITS_SCHEMA)
