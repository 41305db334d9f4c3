"""Data checks on one table: their violating rows, and all their counts in a single pass."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A task counts about this many keys at most, however large the table is.
TASK_KEYS = 250_000


@dataclass(frozen=True)
class TableChecks:
    """What a table must satisfy. In the `unique` key, nulls equal each other."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    not_empty: bool = False


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The key values held by more than one row, with their `row_count`."""
    return _count_per_key(rows, key).filter("row_count > 1")


def key_text(key: Sequence[str]) -> Column:
    """A key's values joined by '|', so that keys of different tables fit one column."""
    parts = [F.col(name).cast("string") for name in key]
    return F.array_join(F.array(*parts), "|", null_replacement="<null>")


def find_violating_rows(
    rows: DataFrame, checks: TableChecks
) -> dict[tuple[str, str], DataFrame]:
    """For each (check name, column names), a lazy frame with one row per violation."""
    found = {
        ("not_null", name): rows.filter(F.isnull(name)) for name in checks.not_null
    }
    if checks.unique:
        found["unique", ",".join(checks.unique)] = find_duplicate_keys(
            rows, checks.unique
        )
    if checks.not_empty:
        probe = rows.limit(1).agg(F.count("*").alias("row_count"))
        found["not_empty", ""] = probe.filter("row_count = 0")
    return found


def count_violations(rows: DataFrame, checks: TableChecks) -> DataFrame:
    """One row per check, passed or not: `check_name`, `column_names`, `violations`, `passed`."""
    if checks.unique:
        are_null = {f"{name}_nulls": F.isnull(name) for name in checks.not_null}
        rows = _count_per_key(rows, checks.unique, **are_null)
        counts = {
            ("not_null", name): F.sum(f"{name}_nulls") for name in checks.not_null
        }
        counts["unique", ",".join(checks.unique)] = F.count_if(F.col("row_count") > 1)
    else:
        counts = {
            ("not_null", name): F.count_if(F.isnull(name)) for name in checks.not_null
        }
    if checks.not_empty:
        counts["not_empty", ""] = (F.count("*") == 0).cast("bigint")
    results = [
        F.struct(
            F.lit(check).alias("check_name"),
            F.lit(columns).alias("column_names"),
            F.zeroifnull(count).alias("violations"),
        )
        for (check, columns), count in counts.items()
    ]
    report = rows.agg(F.array(*results).alias("results")).select(F.inline("results"))
    return report.selectExpr("*", "violations = 0 as passed")


def _count_per_key(
    rows: DataFrame, key: Sequence[str], **conditions: Column
) -> DataFrame:
    """Per key value: its `row_count`, and how many of its rows meet each condition.

    Keys are nearly all distinct, so a plain aggregate would hold a task's whole input in memory and
    save nothing. A large table is summed batch by batch instead, which is enough to thin out a hot
    key, and then dealt to as many tasks as it needs.
    """
    counts = {"row_count": F.lit(1), **conditions}
    ones = rows.select(
        *key, *(one.cast("long").alias(name) for name, one in counts.items())
    )
    if (tasks := ceil(rows.count() / TASK_KEYS)) > 1:
        ones = ones.mapInArrow(
            partial(_sum_batches_by_key, [*key], [*counts]), ones.schema
        )
        ones = ones.repartition(tasks, *key)
    return ones.groupBy(*key).agg(*(F.sum(name).alias(name) for name in counts))


def _sum_batches_by_key(
    key: list[str], counts: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(key, use_threads=False)
        sums = groups.aggregate([(name, "sum") for name in counts])
        yield from sums.rename_columns(
            {f"{name}_sum": name for name in counts}
        ).to_batches()
