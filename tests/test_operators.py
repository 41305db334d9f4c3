import random
from collections import Counter
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from labor_signals.operators import quality, ranking, reshape, terms, timeseries
from labor_signals.operators.dedup import deduplicate_by_load_time, first_per_key
from labor_signals.operators.joins import join_key_statistics
from tests.support import assert_rows_equal, make_df, collect_sorted_rows, settings


def month_range(count, start="2019-01"):
    return [month.date() for month in pd.date_range(start, periods=count, freq="MS")]


def test_first_per_key_returns_entire_first_row(spark):
    df = make_df(
        spark,
        "k string, n int, v string",
        [("a", 2, "late"), ("a", 1, None), (None, 5, "x"), (None, 4, "y")],
    )
    assert_rows_equal(first_per_key(df, ["k"], ["n"]), [("a", 1, None), (None, 4, "y")])


def test_deduplicate_keeps_earliest_load_even_with_null_value(spark):
    df = make_df(
        spark,
        "k string, v int, loaded_at int",
        [("a", 7, 2), ("a", None, 1), ("a", None, 1)],
    )
    assert_rows_equal(deduplicate_by_load_time(df, ["k"]), [("a", None)])


@pytest.mark.parametrize("spark_cuts_up_to", [1000, 2])
def test_top_k_per_group(spark, spark_cuts_up_to):
    df = spark.range(100, numPartitions=5).withColumn("big", F.col("id") > 1)
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": spark_cuts_up_to}
    ):
        top_rows = collect_sorted_rows(
            ranking.top_k_per_group(df, ["big"], [F.desc("id")], 3)
        )
    assert_rows_equal(
        top_rows,
        [(99, True, 1), (98, True, 2), (97, True, 3), (1, False, 1), (0, False, 2)],
    )


def test_latest_value_aggs_preserves_nulls_in_selected_row(spark):
    df = make_df(spark, "t int, a int, b int", [(1, 1, 1), (2, 2, None), (3, None, 3)])
    latest_df = df.agg(
        *ranking.latest_value_aggs({"when": "t", "b": "b"}, "t", F.isnotnull("a"))
    )
    assert_rows_equal(latest_df, [(2, None)])


def test_pivot_keeps_periods_without_listed_keys(spark):
    df = make_df(
        spark,
        "m int, k string, v double",
        [(1, "a", 1), (1, "b", 5), (1, "c", 3), (2, "z", 9)],
    )
    wide_df = reshape.pivot(df, "m", "k", "v", {"first": "a", "others": ("b", "c")})
    assert_rows_equal(wide_df, [(1, 1.0, 5.0), (2, None, None)])


def test_combine_single_rows_handles_empty_dataframe(spark):
    combined_df = reshape.combine_single_rows(
        make_df(spark, "a int", [(1,)]), make_df(spark, "b string", [])
    )
    assert_rows_equal(combined_df, [(1, None)])


def test_conform_to_schema_adds_casts_and_drops_columns(spark):
    conformed_df = reshape.conform_to_schema(
        make_df(spark, "a int, extra int", [(1, 2)]), {"b": "date", "a": "double"}
    )
    assert conformed_df.dtypes == [("b", "date"), ("a", "double")]
    assert_rows_equal(conformed_df, [(None, 1.0)])


def test_year_over_year_change_lags_by_rows_unless_by_calendar(spark):
    series = [(month, 100.0 + i) for i, month in enumerate(month_range(14)) if i != 5]
    changes_df = make_df(spark, "month date, v double", series).select(
        "month",
        timeseries.year_over_year_change("v"),
        timeseries.year_over_year_change("v", by_calendar=True),
    )
    expected = [
        (date(2020, 1, 1), None, 12.0),
        (date(2020, 2, 1), 13.0, (113 / 101 - 1) * 100),
    ]
    assert_rows_equal(changes_df.where("year(month) = 2020"), expected)


def test_spike_thresholds_match_pandas_rolling_window(spark):
    rng = random.Random(1)
    values = pd.Series([rng.lognormvariate(0, 1) for _ in range(60)])
    trailing_window = values.shift().rolling(6, min_periods=4)
    thresholds = trailing_window.mean() + 2 * trailing_window.std()
    expected = [
        (i, None if pd.isna(threshold) else threshold, value > threshold)
        for i, (value, threshold) in enumerate(zip(values, thresholds))
    ]
    flagged_df = timeseries.flag_spikes(
        make_df(spark, "t int, v double", enumerate(values)), "v", "t"
    )
    assert_rows_equal(flagged_df.select("t", "threshold", "is_spike"), expected)


def test_constant_series_with_large_values_has_no_spikes(spark):
    levels = [10**12 + tenths / 10 for tenths in range(1, 10)]
    df = make_df(
        spark, "t int, v double", [(i, level) for level in levels for i in range(9)]
    )
    assert timeseries.flag_spikes(df, "v", "t", ["v"]).where("is_spike").isEmpty()


def test_rebase_starts_at_first_complete_period(spark):
    panel_df = make_df(
        spark, "t int, a double, b double", [(1, 5, None), (2, 10, 0), (3, 15, 4)]
    )
    rebased_df = timeseries.rebase_to_common_start(
        panel_df, "t", {"a_pct": "a", "b_pct": "b"}
    )
    assert_rows_equal(rebased_df, [(2, 0.0, None), (3, 50.0, None)])


def test_split_at_months_covers_range_without_gaps_or_overlaps(spark):
    ranges = [
        (1, date(2020, 1, 15), date(2020, 3, 10)),
        (2, date(2025, 12, 1), date(2026, 2, 1)),
        (3, date(2024, 5, 5), date(2024, 5, 5)),
        (4, date(2024, 5, 5), date(2023, 1, 1)),
    ]
    intervals_df = timeseries.split_at_months(
        make_df(spark, "id int, a date, b date", ranges), "a", "b"
    )
    assert_rows_equal(
        intervals_df,
        [
            (1, date(2020, 1, 15), date(2020, 2, 1)),
            (1, date(2020, 2, 1), date(2020, 3, 1)),
            (1, date(2020, 3, 1), date(2020, 3, 10)),
            (2, date(2025, 12, 1), date(2026, 1, 1)),
            (2, date(2026, 1, 1), date(2026, 2, 1)),
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [("a", 1), ("a", 1), ("A", 1), (None, 2), (None, 2), ("b", None)]]
)
def test_violation_counts_match_violating_rows(spark, rows):
    df = make_df(spark, "k string, n int", rows)
    checks = quality.TableChecks(not_null=["k", "n"], unique=["k", "n"], not_empty=True)
    report_rows = quality.count_violations(df, checks).collect()
    counts_by_check = {
        check: violations_df.count()
        for check, violations_df in quality.find_violating_rows(df, checks).items()
    }
    assert {
        (row.check_name, row.column_names): row.violations for row in report_rows
    } == counts_by_check
    assert list(counts_by_check.values()) == ([2, 1, 2, 0] if rows else [0, 0, 0, 1])


@pytest.mark.parametrize("hot_keys", [1, 3, 100])
def test_hot_and_tail_keys_are_each_joined_once(spark, hot_keys):
    facts_df = spark.range(60).withColumn(
        "k", F.when(F.col("id") < 40, 0).otherwise(F.col("id") % 7)
    )
    counts_df = facts_df.groupBy("k").count()
    assert_rows_equal(
        join_key_statistics(facts_df, counts_df, "k", "count", hot_keys),
        facts_df.join(counts_df, "k"),
    )


@pytest.mark.parametrize("tasks", [1, 7])
def test_frequent_words_are_exact_regardless_of_partitioning(spark, tasks):
    rng = random.Random(2)
    word_probs = {f"w{i}": i / 1000 for i in range(5, 80, 3)}
    texts = [
        (
            group,
            " ".join(
                f"{word} {word}"
                for word in word_probs
                if rng.random() < word_probs[word]
            ),
        )
        for group, size in enumerate([3000, 40, 1])
        for _ in range(size)
    ]
    group_sizes = Counter(group for group, _ in texts)
    doc_freqs = Counter(
        (group, word) for group, text in texts for word in set(text.split())
    )
    # Range partitioning by text skews each word into a few partitions, leaving it rare in the rest.
    df = make_df(spark, "g int, text string", texts).repartitionByRange(tasks, "text")
    expected = [
        (*key, n, group_sizes[key[0]])
        for key, n in doc_freqs.items()
        if 20 * n >= group_sizes[key[0]]
    ]
    assert_rows_equal(terms.find_frequent_words(df, "g", "text", 0.05), expected)
