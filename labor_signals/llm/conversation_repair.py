"""Audit conversations and repair their structure with a minimum-cost edit script.

Conversations are processed in *parts* of bounded size, and nearly all fit in one. Spark detects
the faults and applies the edits. Python receives only each part's *shape*, a string with one
character per row, and caches the solution for each shape.

Long conversations are sorted and split across many tasks. Each part is reduced to its transition
costs between all pairs of states, `hirschberg` selects the states at the part boundaries, and each
part is then repaired between its entry and exit states. The result is the same as repairing the
whole conversation at once.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from labor_signals.functions.arrays import prevent_inlining
from labor_signals.llm import hirschberg
from labor_signals.llm.hirschberg import START, INVALID_ROW_CODE, Transition
from labor_signals.operators.partitioning import add_row_positions
from labor_signals.sources.tables import Table
from labor_signals.storage.folders import materialize

CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
    key=("conv_id", "turn"),
)
PART_ROWS = 512
PART_BYTES = 2**22

FAULTS = ("blank", "duplicate", "truncated")
MEASURES = ("gaps", *FAULTS, "illegal", "cost")

_ROW_COLUMNS = ("turn", "role", "text")
_WHITESPACE = " \t\n\v\f\r"
_SHAPE_CACHE_SIZE = 1_024

_STEP_TYPE = pa.list_(pa.struct(dict.fromkeys(Transition._fields, pa.int64())))
_BOUNDARY_STATES_TYPE = pa.list_(pa.struct({"enter": pa.int32(), "leave": pa.int32()}))
_EDIT_SCRIPT_TYPE = pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "script": _EDIT_SCRIPT_TYPE}
)


def repair_conversations(
    turns: DataFrame, part_rows: int = PART_ROWS, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return one row per `conv_id` and `part` with its repaired `messages`, `audit` and `MEASURES`.

    A conversation within both size limits has a single part, flagged `is_whole`. Any other is split
    into parts ordered by `part`, whose measures sum to the conversation's totals. A row is `blank`
    if it has no visible character, otherwise `duplicate` if its role and text appeared earlier,
    otherwise `truncated` if it does not end in one of `.!?`. Blank and duplicate rows are always
    deleted. `gaps` counts missing turn numbers, and `illegal` counts invalid role transitions
    between adjacent rows. Roles are identified by their first letter. The audit has one letter per
    edit (Keep, Rerole, Insert, Delete), and ties in cost are broken by its ASCII order. Each message
    has its original `turn`, its `role` and its `text`; inserted ones have a null turn and empty text.

    Rows are ordered by turn (nulls first), then role, then text, so a repeated row is a duplicate.
    Null text is blank, a null role is unknown, and rows with a null id form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    if part_rows < 2:
        raise ValueError("a part must have room for two rows")
    turns = turns.select("conv_id", *_ROW_COLUMNS)
    is_long = (F.count("*") > part_rows) | (F.sum(F.octet_length("text")) > part_bytes)
    size_flags = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        is_long.alias("is_long")
    )
    long_ids = materialize(size_flags.where("is_long"), "long-conversations")
    if long_ids.count == 0:
        return _repair_parts(_group_small_conversations(turns))
    join_args = long_ids.join_side(), F.col("conv_id").eqNullSafe(F.col("long_id"))
    whole_parts = _group_small_conversations(turns.join(*join_args, "left_anti"))
    split_parts = _split_into_parts(
        turns.join(*join_args, "left_semi"), part_rows, part_bytes
    )
    return _repair_parts(whole_parts).unionByName(_repair_parts(split_parts))


def build_repair_report(
    parts: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the `MEASURES`, the full `audit` and `repaired_sha256` for each `conv_id`.

    `repaired_sha256` is the digest of the repaired `role:text` lines. Ids in `conversations` that
    have no parts are reported with zero measures, an empty audit and the empty string's digest.
    """
    lines = F.transform(
        "messages", lambda message: F.concat_ws(":", message["role"], message["text"])
    )
    with_transcript = parts.withColumn("transcript", F.array_join(lines, "\n"))
    digest = F.when(F.col("is_whole"), F.sha2("transcript", 256)).alias("digest")
    edits = F.struct("part", "audit").alias("edits")
    extra_dfs = [_compute_streaming_digests(with_transcript.where("not is_whole"))]
    if conversations is not None:
        extra_dfs.append(conversations.select("conv_id"))
    combined_df = with_transcript.select("conv_id", *MEASURES, edits, digest)
    for extra_df in extra_dfs:
        combined_df = combined_df.unionByName(extra_df, allowMissingColumns=True)
    return combined_df.groupBy("conv_id").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in MEASURES),
        F.array_join(F.sort_array(F.collect_list("edits"))["audit"], "").alias("audit"),
        F.coalesce(F.max("digest"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def _group_small_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate each conversation into one part. Assumes they are all within the size limits."""
    rows = F.sort_array(F.collect_list(F.struct(*_ROW_COLUMNS))).alias("rows")
    messages = prevent_inlining(F.transform("rows", lambda row: row.dropFields("turn")))
    duplicate_flags = F.transform(
        "said", lambda message, i: F.array_position("said", message) <= i
    ).alias("seen")
    grouped = turns.groupBy("conv_id").agg(rows).withColumn("said", messages)
    parts = grouped.select(
        "conv_id", F.lit(0).cast("long").alias("part"), "rows", duplicate_flags
    )
    return _add_faults_and_shape(parts).withColumns(
        {
            "is_whole": F.lit(True),
            "turn_before": F.lit(None),
            "initial_before": F.lit(""),
            "enter": F.lit(START),
            "leave": F.lit(None).cast("int"),
        }
    )


def _split_into_parts(turns: DataFrame, part_rows: int, part_bytes: int) -> DataFrame:
    """Split conversations of any size into parts, each identified by its first row's position."""
    # A unique tiebreaker spreads identical rows across tasks, which avoids skew in the sort.
    turns_with_id = materialize(
        turns.withColumn("copy", F.monotonically_increasing_id()), "long-turns"
    )
    ordered, total_rows = add_row_positions(
        turns_with_id.read(), "conv_id", *_ROW_COLUMNS, "copy"
    )
    first_occurrences = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(
        F.min("position").alias("position")
    )
    partition_cols = ("conv_id", "stretch")
    cumulative_bytes = F.sum(F.zeroifnull(F.octet_length("text"))).over(
        Window.partitionBy(*partition_cols).orderBy("position")
    )
    row = F.struct(
        "position",
        F.struct(*_ROW_COLUMNS).alias("row"),
        F.isnull("is_first").alias("seen"),
    )
    grouped = (
        ordered.join(
            first_occurrences.selectExpr("position", "true as is_first"),
            "position",
            "left",
        )
        .withColumn("stretch", F.expr(f"position div {part_rows}"))
        .withColumn("piece", F.floor(cumulative_bytes / part_bytes))
        .groupBy(*partition_cols, "piece")
        .agg(
            F.min("position").alias("part"),
            F.sort_array(F.collect_list(row)).alias("all"),
        )
        .selectExpr("conv_id", "part", "all.row as rows", "all.seen as seen")
    )
    parts = materialize(_add_faults_and_shape(grouped), "conversation-parts").read()

    last_row = F.element_at("rows", -1)
    previous_parts = parts.select(
        (F.col("part") + F.length("shape")).alias("next_part"),
        F.col("conv_id").alias("same_id"),
        last_row["turn"].alias("turn_before"),
        _encode_role(last_row["role"]).alias("initial_before"),
    )
    steps = parts.select(
        "conv_id",
        "part",
        _make_cached_udf(_compute_shape_step, _STEP_TYPE)("shape").alias("step"),
    )
    return (
        parts.join(
            _compute_boundary_states(steps, part_rows**2, part_rows, total_rows), "part"
        )
        .join(
            previous_parts, F.expr("part = next_part and conv_id <=> same_id"), "left"
        )
        .fillna({"initial_before": ""})
        .withColumn("is_whole", F.lit(False))
    )


def _compute_boundary_states(
    steps: DataFrame, span_size: int, fan_in: int, total_rows: int
) -> DataFrame:
    """Return each `part`'s entry and exit state. A conversation's last part has a null exit state.

    Steps within a span of `span_size` positions are solved together. If a conversation may cover
    several spans, each span is first composed into one step, and the resulting problem, `fan_in`
    times smaller, is solved recursively.
    """
    members = F.sort_array(F.collect_list(F.struct("part", "step"))).alias("members")
    spans = steps.groupBy("conv_id", F.expr(f"part div {span_size}").alias("span")).agg(
        members
    )
    spans = materialize(
        spans.withColumn("part", F.col("members")[0]["part"]), "spans"
    ).read()
    if span_size >= total_rows:
        spans = spans.withColumns(
            {"enter": F.lit(START), "leave": F.lit(None).cast("int")}
        )
    else:
        composed_steps = spans.withColumn(
            "step", _make_cached_udf(_compose_steps, _STEP_TYPE)("members.step")
        )
        spans = spans.join(
            _compute_boundary_states(
                composed_steps, span_size * fan_in, fan_in, total_rows
            ),
            "part",
        )
    boundary_states = _make_cached_udf(_solve_boundary_states, _BOUNDARY_STATES_TYPE)(
        "members.step", "enter", "leave"
    )
    solved_spans = spans.select(
        F.col("members.part").alias("part"), boundary_states.alias("states")
    )
    return solved_spans.select(F.inline(F.arrays_zip("part", "states"))).select(
        "part", "states.*"
    )


def _encode_role(role: Column) -> Column:
    initial = F.left(role, F.lit(1))
    return F.when(initial.isin(*"sua"), initial).otherwise("o")


def _add_faults_and_shape(parts: DataFrame) -> DataFrame:
    """Add each row's first matching fault and the part's shape. `seen` flags the duplicate rows."""

    def detect_fault(row: Column, is_duplicate: Column) -> Column:
        trimmed = F.rtrim(F.coalesce(row["text"], F.lit("")), F.lit(_WHITESPACE))
        is_complete = (
            trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
        )
        return (
            F.when(trimmed == "", "blank")
            .when(is_duplicate, "duplicate")
            .when(~is_complete, "truncated")
        )

    def encode_row(row: Column, fault: Column) -> Column:
        role_code = _encode_role(row["role"])
        row_code = F.when(F.isnull(fault), role_code).when(
            fault == "truncated", F.upper(role_code)
        )
        return row_code.otherwise(INVALID_ROW_CODE)

    with_faults = parts.withColumn(
        "faults", F.zip_with("rows", "seen", detect_fault)
    ).drop("seen")
    return with_faults.withColumn(
        "shape", F.array_join(F.zip_with("rows", "faults", encode_row), "")
    )


def _repair_parts(parts: DataFrame) -> DataFrame:
    turn_numbers = F.array_compact(F.concat(F.array("turn_before"), "rows.turn"))
    gaps = (
        F.array_max(turn_numbers)
        - F.array_min(turn_numbers)
        + 1
        - F.size(F.array_distinct(turn_numbers))
    )
    role_codes = F.concat(
        "initial_before", F.array_join(F.transform("rows.role", _encode_role), "")
    )
    valid_transition_count = F.regexp_count(role_codes, F.lit("[sa](?=u)|u(?=a)"))
    faults = F.array_compact("faults")
    measures = {
        "gaps": F.zeroifnull(gaps),
        **{
            name: F.size(faults) - F.size(F.array_remove(faults, name))
            for name in FAULTS
        },
        "illegal": F.length(role_codes) - 1 - valid_transition_count,
        "cost": F.col("repair.cost"),
    }

    def build_message(script_entry: Column) -> Column:
        row = F.get("rows", script_entry["row"])
        return F.struct(
            row["turn"].alias("turn"),
            F.coalesce(script_entry["role"], row["role"]).alias("role"),
            F.coalesce(row["text"], F.lit("")).alias("text"),
        )

    repair = _make_cached_udf(_compute_shape_repair, _REPAIR_TYPE, _SHAPE_CACHE_SIZE)(
        "shape", "enter", "leave"
    )
    return parts.withColumn("repair", repair).select(
        "conv_id",
        "part",
        "is_whole",
        *(value.cast("long").alias(name) for name, value in measures.items()),
        "repair.audit",
        F.transform("repair.script", build_message).alias("messages"),
    )


def _make_cached_udf(
    func: Callable, return_type: pa.DataType, cache_size: int = 0
) -> Callable[..., Column]:
    """Wrap a function of small values as an Arrow UDF with a per-task LRU cache of `cache_size`."""

    @F.arrow_udf(from_arrow_type(return_type))
    def evaluate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_func = lru_cache(cache_size)(func)
        for batch in batches:
            columns = (column.to_pylist() for column in batch.flatten())
            yield pa.array(list(map(cached_func, *columns)), return_type)

    return lambda *columns: evaluate_batches(F.struct(*columns))


def _deserialize_steps(serialized_steps: list[list[dict]]) -> list[hirschberg.Step]:
    return [
        [Transition(**transition) for transition in step] for step in serialized_steps
    ]


def _compute_shape_step(shape: str) -> list[dict]:
    return [
        transition._asdict()
        for transition in hirschberg.compose_steps(hirschberg.build_row_steps(shape))
    ]


def _compose_steps(steps: list[list[dict]]) -> list[dict]:
    return [
        transition._asdict()
        for transition in hirschberg.compose_steps(_deserialize_steps(steps))
    ]


def _solve_boundary_states(
    steps: list[list[dict]], enter: int, leave: int | None
) -> list[dict]:
    path = hirschberg.find_min_cost_path(_deserialize_steps(steps), enter, leave)
    entry_states = [transition.source for transition in path[: len(steps)]]
    return [
        {"enter": start, "leave": end}
        for start, end in zip(entry_states, [*entry_states[1:], leave])
    ]


def _compute_shape_repair(shape: str, enter: int, leave: int | None) -> dict:
    """Return the cost, audit and edit script (each message's source `row` and any new `role`)."""
    path = hirschberg.find_min_cost_path(
        hirschberg.build_row_steps(shape), enter, leave
    )
    script = []
    for row_index, transition in enumerate(path):
        state = transition.source
        for edit in transition.audit.replace("D", ""):
            role, state = hirschberg.next_speaker(state)
            source_row = None if edit == "I" else row_index
            new_role = None if edit == "K" else role
            script.append({"row": source_row, "role": new_role})
    audit = "".join(transition.audit for transition in path)
    return {
        "cost": sum(transition.cost for transition in path),
        "audit": audit,
        "script": script,
    }


def _compute_streaming_digests(parts: DataFrame) -> DataFrame:
    """Hash each long transcript part by part in one task, since SHA-256 cannot be parallelized."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["conv_id"], batch["transcript"])
        )
        for conv_id, transcripts in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for i, text in enumerate(
                filter(None, (text.as_py() for _, text in transcripts))
            ):
                digest.update((f"\n{text}" if i else text).encode())
            columns = {"conv_id": pa.repeat(conv_id, 1), "digest": [digest.hexdigest()]}
            yield pa.record_batch(columns)

    sorted_parts = (
        parts.select("conv_id", "part", "transcript")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return sorted_parts.mapInArrow(
        hash_partition, f"conv_id {dict(parts.dtypes)['conv_id']}, digest string"
    )
