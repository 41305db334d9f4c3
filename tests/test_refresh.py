from datetime import date

import pytest

from labor_signals.marts import build
from labor_signals.plans import checks, queries
from labor_signals.sources.tables import RAW_TABLES
from labor_signals.storage.warehouse import Warehouse
from tests.support import assert_rows_equal, collect_sorted_rows

NARRATIVES = ("narrative_digest", "ipo_market_digest")


def test_violating_rows_match_quality_report_counts(spark, odd_dir):
    read_raw = Warehouse.scratch(spark, odd_dir).read
    for table, check, columns, violations, _ in queries.quality_report(
        spark, odd_dir
    ).collect():
        assert (
            checks.violating_rows(read_raw, table, check, columns).count() == violations
        )


def test_strict_run_fails_before_writing_any_mart(spark, odd_dir):
    warehouse = Warehouse.scratch(spark, odd_dir)
    with pytest.raises(
        checks.DataQualityError, match=r"raw_layoffs: unique\(layoff_id\)"
    ):
        queries.rebuild_all_marts(spark, odd_dir, warehouse, strict=True)
    assert warehouse.read(checks.REPORT_TABLE).count() == 22
    assert not any(warehouse.exists(mart) for mart in build.MARTS)


def test_daily_refresh_is_idempotent(spark, tiny_dir):
    warehouse = Warehouse.scratch(spark, tiny_dir)
    first_run = collect_sorted_rows(queries.daily_refresh(spark, tiny_dir, warehouse))
    second_run = queries.daily_refresh(spark, tiny_dir, warehouse)
    assert_rows_equal(
        second_run, [(name, row_count, 0) for name, row_count, _ in first_run]
    )


@pytest.mark.parametrize(
    ("job", "counters"),
    [
        (queries.weekly_refresh, ["rows_added"]),
        (queries.monthly_refresh, []),
        (queries.catch_up_news, ["history_added", "fresh_added"]),
    ],
)
def test_refresh_jobs_are_idempotent(spark, tiny_dir, job, counters):
    warehouse = Warehouse.scratch(spark, tiny_dir)
    runs = []
    has_new_rows = []
    for _ in range(2):
        report = job(spark, tiny_dir, warehouse)
        row_counts = [(name, warehouse.read(name).count()) for name in RAW_TABLES]
        runs.append(
            collect_sorted_rows(report.drop(*counters, "previous_fear_share_pct"))
            + row_counts
        )
        has_new_rows.append(
            any(row[name] for row in report.collect() for name in counters)
        )
    assert_rows_equal(*runs)
    assert has_new_rows == [bool(counters), False]


def test_later_start_date_filters_marts_and_earlier_one_restores_articles(
    spark, odd_dir
):
    warehouse = Warehouse.scratch(spark, odd_dir)
    start = date(2024, 1, 1)
    full_report = collect_sorted_rows(
        queries.rebuild_all_marts(spark, odd_dir, warehouse)
    )
    filtered_report = collect_sorted_rows(
        queries.rebuild_all_marts(spark, odd_dir, warehouse, start)
    )
    assert (
        full_report
        != filtered_report
        == collect_sorted_rows(queries.rebuild_all_marts(spark, odd_dir, start=start))
    )
    assert build.build_mart(warehouse, "news_classified").count == 0
    restored_count = build.read_mart(warehouse, "news_classified").count()
    assert ("news_classified", restored_count) in [row[:2] for row in full_report]


def test_cadence_builds_its_marts_and_upstream_dependencies(spark, empty_dir):
    built_marts = {
        name
        for (name,) in collect_sorted_rows(
            queries.rebuild_all_marts(spark, empty_dir, cadence="monthly"), "mart"
        )
    }
    assert set(build.MARTS) - built_marts == {
        "news_embeddings",
        "macro_monthly",
        "monthly_news_fear_index",
    }
