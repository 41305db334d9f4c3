"""Tests for incremental news refreshes. Inline payloads, even malformed ones, are synthetic."""

import re
from datetime import date

import pytest

from labor_signals.ingest import expected_sql, loads, queries
from labor_signals.ingest.news_sessions import (
    RESPONSES_TABLE,
    DecodedResponseCache,
    refresh_news,
)
from labor_signals.operators.key_index import KeyIndex
from labor_signals.sources.tables import HEADLINES, PAYLOADS
from labor_signals.storage.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    make_payload,
    collect_sorted_rows,
    make_table_df,
)

RUN_DATE = date(2024, 3, 20)


def make_archive_payload(payload_id, title="first", **date_by_url):
    articles = [
        {"url": url, "title": title, "seendate": f"{date_by_url[url]}T000000Z"}
        for url in date_by_url
    ]
    return make_payload(payload_id, "archive", {"articles": articles})


ARCHIVE_PAYLOADS = [
    make_archive_payload(1, a="20240319", b="20240105"),
    make_archive_payload(2, c="20240210", bad="never"),
    make_archive_payload(3, d="20240321", future="20270101"),
    make_payload(5, "archive", "<html>"),
]


def run_archive_refresh(spark, warehouse, payloads, date_or_range):
    """Run a news refresh and return the counts for the archive feed.

    The counts are (new payloads, overlapping payloads, skipped payloads, inserted articles).
    """
    report_df = refresh_news(
        warehouse, make_table_df(spark, PAYLOADS, payloads), date_or_range
    ).report()
    return collect_sorted_rows(report_df.filter("feed = 'archive'"))[0][1:]


@pytest.mark.parametrize("folder", ["small_dir", "empty_dir"])
def test_refresh_sessions_match_sql_and_build_article_id_index(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    warehouse = Warehouse.scratch(spark, data_dir)
    report_df = queries.news_refresh_sessions(spark, data_dir, warehouse)
    assert_matches_sql(report_df, expected_sql.NEWS_SESSION_COUNTS, data_dir)
    key_schema = warehouse.read(HEADLINES.name).select("article_id").schema
    assert KeyIndex(warehouse, HEADLINES.name, key_schema).exists()


def test_payloads_are_parsed_once_and_past_dates_still_load(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("labor_signals.storage.warehouse.MERGE_FANOUT", 2)
    assert run_archive_refresh(spark, warehouse, ARCHIVE_PAYLOADS * 2, RUN_DATE) == (
        4,
        0,
        0,
        1,
    )

    # These reuse cached payload IDs, so they would only load if the payloads were parsed again.
    modified_payloads = [
        make_archive_payload(payload_id, "again", again="20240321")
        for payload_id in (1, 2, 3, 5)
    ]
    all_payloads = [
        *modified_payloads,
        make_archive_payload(0, "late", e="20240107"),
        make_archive_payload(6, "late", a="20240106"),
    ]
    assert run_archive_refresh(spark, warehouse, all_payloads, date(2024, 3, 22)) == (
        2,
        2,
        2,
        1,
    )
    assert run_archive_refresh(
        spark, warehouse, all_payloads, (date(2024, 1, 1), date(2024, 1, 31))
    ) == (0, 3, 3, 2)
    assert [
        run_archive_refresh(spark, warehouse, batch, date(2027, 1, 2))[-1]
        for batch in ([], all_payloads)
    ] == [0, 1]

    title_by_url = dict(
        collect_sorted_rows(warehouse.read(HEADLINES.name), "url", "title")
    )
    assert title_by_url == {
        **dict.fromkeys(["a", "b", "d", "future"], "first"),
        "e": "late",
    }
    assert len(warehouse.folders(RESPONSES_TABLE)) == 1
    files = (
        DecodedResponseCache(warehouse)
        .records(date(2024, 2, 29), date(2024, 3, 1))
        .inputFiles()
    )
    assert set(re.findall(r"month=(\S{7})", " ".join(files))) == {"2024-02", "2024-03"}


@pytest.mark.parametrize(
    ("owner", "step"),
    [(DecodedResponseCache, "_write_segment"), (loads.LoadSpec, "insert")],
)
def test_interrupted_refresh_recovers_on_rerun(
    spark, warehouse, monkeypatch, owner, step
):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, interrupt)
        run_archive_refresh(spark, warehouse, ARCHIVE_PAYLOADS, RUN_DATE)
    refresh_news(warehouse, make_table_df(spark, PAYLOADS, ARCHIVE_PAYLOADS), RUN_DATE)
    assert collect_sorted_rows(warehouse.read(HEADLINES.name), "url") == [("a",)]
    rejects = collect_sorted_rows(
        warehouse.read(loads.REJECTS_TABLE), "payload_id", "reason"
    )
    assert rejects == [(2, "bad_date"), (3, "outside_period"), (5, "not_json")]


def test_reversed_date_range_raises_value_error(spark, warehouse):
    with pytest.raises(ValueError, match="after its last day"):
        run_archive_refresh(
            spark, warehouse, ARCHIVE_PAYLOADS, (RUN_DATE, date(2024, 1, 1))
        )
