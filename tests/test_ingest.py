import hashlib
from datetime import date

import pyarrow.parquet as pq
import pytest

from labor_signals.ingest import audit, expected_sql, loads, queries
from labor_signals.ingest.backfill import NewsBackfill
from labor_signals.sources.tables import (
    HEADLINES,
    JOLTS,
    PAYLOADS,
    read_table,
    table_path,
)
from labor_signals.storage.warehouse import Warehouse
from tests.odd_rows import corrupt_payloads
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_headline,
    make_payload,
    collect_sorted_rows,
    make_table_df,
    write_data_dir,
)

LOAD_QUERIES = {
    queries.ingest_bls_series: expected_sql.NEW_PERIOD_OBSERVATIONS,
    queries.ingest_fred_series: expected_sql.NEW_DATED_OBSERVATIONS,
    queries.ingest_stock_prices: expected_sql.NEW_CLOSES,
    queries.ingest_fresh_news: expected_sql.NEW_FRESH_HEADLINES,
    queries.ingest_news_history: expected_sql.NEW_HISTORY_HEADLINES,
    queries.ingest_layoff_events: expected_sql.NEW_LAYOFF_EVENTS,
    queries.ingest_job_postings: expected_sql.NEW_POSTINGS,
    queries.ingest_prediction_markets: expected_sql.NEW_MARKET_SNAPSHOTS,
    queries.refresh_recent_news: expected_sql.NEW_RECENT_HEADLINES,
}
REPORT_QUERIES = {
    queries.backfill_news_history: expected_sql.BACKFILL_PROGRESS,
    queries.backfill_fill_gaps: expected_sql.HEADLINES_INSERTED_BY_TWO_BACKFILLS,
    queries.split_month_windows: expected_sql.BACKFILL_WINDOWS,
    queries.payload_rejects: expected_sql.REJECTED_PAYLOADS,
    queries.load_audit: expected_sql.PENDING_SERIES_LOADS,
    queries.record_rejects: expected_sql.REJECTED_RECORDS,
    queries.ignored_revisions: expected_sql.REVISED_VALUES,
}


@pytest.mark.parametrize("load", LOAD_QUERIES)
def test_load_matches_sql_and_is_idempotent(spark, small_dir, load):
    warehouse = Warehouse.scratch(spark, small_dir)
    assert_matches_sql(load(spark, small_dir, warehouse), LOAD_QUERIES[load], small_dir)
    reject_count = warehouse.read(loads.REJECTS_TABLE).count()
    assert load(spark, small_dir, warehouse).isEmpty()
    assert warehouse.read(loads.REJECTS_TABLE).count() == reject_count > 0


@pytest.fixture(scope="module")
def damaged_dir(small_dir, tmp_path_factory):
    payloads = pq.read_table(table_path(small_dir, PAYLOADS.name)).to_pylist()
    return write_data_dir(
        tmp_path_factory.mktemp("damaged"), feed_payloads=corrupt_payloads(payloads)
    )


@pytest.mark.parametrize("load", LOAD_QUERIES)
def test_load_drops_only_malformed_records_from_corrupt_payloads(
    spark, damaged_dir, load
):
    assert_matches_sql(load(spark, damaged_dir), LOAD_QUERIES[load], damaged_dir)


@pytest.mark.parametrize("report", REPORT_QUERIES)
def test_report_matches_sql(spark, small_dir, report):
    assert_matches_sql(report(spark, small_dir), REPORT_QUERIES[report], small_dir)


def test_malformed_records_are_quarantined_exactly_once(spark, damaged_dir, warehouse):
    queries.record_rejects(spark, damaged_dir, warehouse)
    rerun_df = queries.record_rejects(spark, damaged_dir, warehouse)
    assert_matches_sql(rerun_df, expected_sql.REJECTED_RECORDS, damaged_dir)


def test_rejected_records_are_numbered_across_series_and_keep_raw_content(spark):
    valid, invalid = (
        {"year": "2024", "period": "M01", "value": value} for value in ("5", "n/a")
    )
    series = [
        {"seriesID": "S", "data": data}
        for data in ([valid, valid], [], [valid, invalid])
    ]
    market = {"id": 1, "question": "Recession?", "outcomes": list("abc")}
    payloads = [
        make_payload(
            1, "cps", {"status": "REQUEST_SUCCEEDED", "Results": {"series": series}}
        ),
        make_payload(
            2,
            "markets",
            [{"question": "Rain?"}, {**market, "outcomePrices": ["x", 1, "y"]}],
        ),
    ]
    payloads_df = make_table_df(spark, PAYLOADS, payloads * 2)
    load_specs = [
        loads.build_household_load(payloads_df),
        loads.build_prediction_markets_load(payloads_df),
    ]
    rejected_df = audit.find_rejected_records(load_specs)
    invalid_outcomes = '{"outcome":"a","price":"x"}\n{"outcome":"c","price":"y"}'
    assert collect_sorted_rows(rejected_df) == [
        (1, 4, "cps", "bad_value", '{"year":"2024","period":"M01","value":"n/a"}'),
        (2, 2, "markets", "bad_outcome", invalid_outcomes),
    ]


def test_loaded_rows_match_table_schema_and_rejects_keep_raw_content(
    spark, tmp_path, warehouse
):
    data = [{"year": "2024", "period": "M01", "value": value} for value in ("5", "n/a")]
    body = {
        "status": "REQUEST_SUCCEEDED",
        "Results": {"series": [{"seriesID": "S", "data": data}]},
    }
    # The error response is synthetic test data.
    payloads = [
        make_payload(1, "jolts", body),
        make_payload(2, "jolts", "<html>Bad gateway</html>"),
    ]
    data_dir = write_data_dir(tmp_path / "data", feed_payloads=payloads * 2)
    started_at = loads.utc_now()
    inserted = loads.build_turnover_load(read_table(spark, data_dir, PAYLOADS)).run(
        warehouse
    )

    assert spark.read.parquet(inserted.path).dtypes == list(JOLTS.types.items())
    (row,) = warehouse.read(JOLTS.name).collect()
    assert (row.value, row.industry_code) == (5.0, None)
    assert started_at <= row.loaded_at <= loads.utc_now()
    assert collect_sorted_rows(warehouse.read(loads.REJECTS_TABLE)) == [
        (
            1,
            "jolts",
            [0, 1],
            "bad_value",
            '{"year":"2024","period":"M01","value":"n/a"}',
        ),
        (2, "jolts", [], "not_json", "<html>Bad gateway</html>"),
    ]
    assert collect_sorted_rows(queries.feed_reject_summary(spark, data_dir)) == [
        ("jolts", "body", "not_json", 1, 1),
        ("jolts", "record", "bad_value", 1, 1),
    ]


def test_recent_window_filter_applies_before_deduplication(spark, tmp_path):
    url_by_timestamp = {
        "2026-05-30T23:59:59Z": "a",
        "2026-05-31T00:00:00Z": "a",
        "2026-07-01T00:00:00Z": "b",
    }
    articles = [
        {"url": url, "title": ts, "publishedAt": ts}
        for ts, url in url_by_timestamp.items()
    ]
    payloads = [make_payload(1, "news", {"status": "ok", "articles": articles})]
    inserted_df = queries.refresh_recent_news(
        spark, write_data_dir(tmp_path, feed_payloads=payloads)
    )
    assert collect_sorted_rows(inserted_df, "feed", "full_text") == [
        ("news", "2026-05-31T00:00:00Z")
    ]


def test_ingest_fresh_news_filters_by_date_range(spark, tmp_path):
    timestamps = (
        "2026-05-31T23:59:59Z",
        "20260601T100000Z",
        "2026-06-02T23Z",
        "2026-06-03T00:00:00,5Z",
    )
    articles = [{"url": ts, "title": ts, "publishedAt": ts} for ts in timestamps]
    payloads = [make_payload(1, "news", {"status": "ok", "articles": articles})]
    data_dir = write_data_dir(tmp_path, feed_payloads=payloads)
    inserted_df = queries.ingest_fresh_news(
        spark, data_dir, None, date(2026, 6, 1), date(2026, 6, 2)
    )
    assert_rows_equal(inserted_df.select("url"), [(ts,) for ts in timestamps[1:3]])


def test_late_payload_backfills_completed_month_without_overwriting_articles(
    spark, warehouse
):
    def make_archive_payload(payload_id, title, **date_by_url):
        articles = [
            {"url": url, "title": title, "seendate": f"{date_by_url[url]}T000000Z"}
            for url in date_by_url
        ]
        return make_payload(payload_id, "archive", {"articles": articles})

    initial_payloads = [make_archive_payload(5, "early", a="20240210")]
    all_payloads = [
        *initial_payloads,
        make_archive_payload(2, "late", a="20240105", b="20240106", c="20240211"),
    ]
    backfill = NewsBackfill(warehouse, date(2024, 1, 1), date(2024, 2, 29))
    backfill.run(make_table_df(spark, PAYLOADS, initial_payloads))
    warehouse.compact(HEADLINES.name)
    backfill.run(make_table_df(spark, PAYLOADS, all_payloads))
    backfill.run(make_table_df(spark, PAYLOADS, all_payloads * 2))

    expected_articles = [("a", "early", 1), ("b", "late", 2), ("c", "late", 2)]
    assert (
        collect_sorted_rows(backfill.articles(), "url", "title", "run")
        == expected_articles
    )
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    expected_by_run = [
        (1, january, 0, 0),
        (1, february, 1, 1),
        (2, january, 2, 1),
        (2, february, 2, 1),
    ]
    assert collect_sorted_rows(backfill.report_by_run()) == expected_by_run
    assert collect_sorted_rows(backfill.report()) == [
        (january, 2, 1, 1),
        (february, 2, 2, 3),
    ]


@pytest.mark.parametrize("commits_before_stop", [0, 1, 2, 3])
def test_interrupted_backfill_resumes_to_same_final_state(
    spark, tmp_path, monkeypatch, commits_before_stop
):
    url_dates = [
        ("a", "0110"),
        ("b", "0131"),
        ("a", "0301"),
        ("c", "0302"),
        ("d", "0303"),
        ("e", "0420"),
    ]
    articles = [
        {"url": url, "title": url, "seendate": f"2024{day}T000000Z"}
        for url, day in url_dates
    ]
    existing_headline = make_headline(hashlib.md5(b"d").hexdigest(), "stored d")
    data_dir = write_data_dir(
        tmp_path,
        feed_payloads=[
            make_payload(1, "archive", {"articles": articles}),
            make_payload(2, "archive", None),
        ],
        raw_news_headlines=[existing_headline],
    )
    payloads_df = read_table(spark, data_dir, PAYLOADS)
    date_range = (date(2024, 1, 5), date(2024, 4, 10))

    failing_warehouse = Warehouse.scratch(spark, data_dir)
    original_commit = failing_warehouse.append_staged
    allowed_commits = iter(range(commits_before_stop))

    def commit_or_interrupt(*args, note):
        if next(allowed_commits, None) is None:
            raise InterruptedError
        original_commit(*args, note)

    monkeypatch.setattr(failing_warehouse, "append_staged", commit_or_interrupt)
    with pytest.raises(InterruptedError):
        NewsBackfill(failing_warehouse, *date_range).run(payloads_df)

    warehouse = Warehouse(spark, failing_warehouse.root, data_dir)
    resumed_backfill = NewsBackfill(warehouse, *date_range)
    resumed_backfill.run(payloads_df)
    resumed_backfill.run(payloads_df)
    texts = collect_sorted_rows(warehouse.read(HEADLINES.name), "full_text")
    assert texts == [("a",), ("b",), ("c",), ("stored d",)]
    assert_rows_equal(
        resumed_backfill.report(),
        [
            (date(2024, 1, 1), 2, 2, 2),
            (date(2024, 2, 1), 0, 0, 2),
            (date(2024, 3, 1), 3, 1, 3),
            (date(2024, 4, 1), 0, 0, 3),
        ],
    )
