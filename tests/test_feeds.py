"""Tests for the feed parsers on small payloads. All bodies, valid or malformed, are synthetic."""

import hashlib
from datetime import date, datetime

from labor_signals.ingest import audit, loads
from labor_signals.sources import news_feeds, series_feeds
from labor_signals.sources.layoff_feed import parse_layoff_events
from labor_signals.sources.market_feed import parse_market_outcomes
from labor_signals.sources.payloads import filter_accepted, filter_rejected
from labor_signals.sources.postings_feed import parse_postings_observations
from labor_signals.sources.tables import PAYLOADS
from tests.support import (
    assert_rows_equal,
    make_payload,
    collect_sorted_rows,
    make_table_df,
)


def make_payloads_df(spark, feed, *bodies, key=None):
    rows = [
        make_payload(payload_id, feed, body, key)
        for payload_id, body in enumerate(bodies)
    ]
    return make_table_df(spark, PAYLOADS, rows)


def collect_accepted_rows(records, *columns):
    return collect_sorted_rows(
        filter_accepted(records).drop("payload_id", "feed", "position"), *columns
    )


def collect_rejection_reasons(records):
    return [
        row.reason
        for row in filter_rejected(records).orderBy("payload_id", "position").collect()
    ]


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_parses_bls_period_observations(spark):
    data = [
        {
            "year": "2024",
            "period": "M01",
            "periodName": "January",
            "value": "5",
            "footnotes": [{}],
        },
        {
            "year": 2024,
            "period": "M13",
            "value": "-",
            "footnotes": [{"text": "a"}, {"text": ""}, None, {"text": "b"}],
        },
        {"year": "2024", "period": "M02", "value": 7.5, "footnotes": "junk"},
        {"year": "2024", "period": "M03", "value": "1,204"},
        {"year": "2024", "period": "M04"},
        {"year": "20X4", "period": "M05", "value": "1"},
        {"year": "2024", "value": "1"},
    ]
    series = [{"seriesID": "S", "data": data}, {"data": data[:1]}]
    body = {"status": "REQUEST_SUCCEEDED", "Results": {"series": series}}
    records = series_feeds.parse_period_observations(
        make_payloads_df(
            spark, "jolts", body, {**body, "status": "REQUEST_NOT_PROCESSED"}
        ),
        "jolts",
    )
    assert collect_accepted_rows(records) == [
        ("S", 2024, "M01", "January", 5.0, ""),
        ("S", 2024, "M02", None, 7.5, ""),
        ("S", 2024, "M13", None, None, "a, b"),
    ]
    assert collect_rejection_reasons(records) == [
        "bad_value",
        "bad_value",
        "bad_date",
        "missing_key",
        "missing_key",
        "bad_status",
    ]


def test_economic_series_dedup_keeps_first_observation_even_if_null(spark):
    original = [
        {"date": "2024-01-01", "value": "."},
        {"date": "2026-02-30", "value": "1"},
    ]
    revised = [
        {"date": "2024-01-01", "value": "4"},
        {"date": "2024-02-01", "value": "5"},
        17,
    ]
    load = loads.build_economic_series_load(
        make_payloads_df(
            spark,
            "fred",
            {"observations": original},
            {"observations": revised},
            key=" s ",
        )
    )
    assert collect_sorted_rows(load.winners(), *load.table.data_columns) == [
        (" s ", date(2024, 1, 1), None),
        (" s ", date(2024, 2, 1), 5.0),
    ]
    assert collect_rejection_reasons(load.records) == ["bad_date", "bad_date"]


def test_daily_closes_are_zipped_with_timestamps_from_first_result_only(spark):
    def make_chart_result(timestamps, *close_arrays):
        return {
            "timestamp": timestamps,
            "indicators": {"quote": [{"close": closes} for closes in close_arrays]},
        }

    day_seconds = 86_400
    first_result = make_chart_result(
        [day_seconds - 1, day_seconds, 2 * day_seconds, None, 4 * day_seconds],
        [0, None, "NaN", 3.0],
        [9, 9, 9, 9, 9],
    )
    body = {
        "chart": {"result": [first_result, make_chart_result([9 * day_seconds], [9.0])]}
    }
    records = series_feeds.parse_daily_closes(
        make_payloads_df(spark, "prices", body, {"chart": {"result": None}}, key="T")
    )
    assert collect_accepted_rows(records) == [("T", date(1970, 1, 1), 0.0)]
    assert collect_rejection_reasons(records) == [
        "bad_value",
        "bad_value",
        "bad_date",
        "no_records",
    ]


def test_article_dedup_keeps_first_valid_record(spark):
    url = "https://news.example/é?a=1 "
    articles = [
        {"url": url, "title": "first", "publishedAt": "yesterday"},
        {
            "url": url,
            "title": " .\tCuts",
            "source": "junk",
            "publishedAt": "2024-01-01T23:00:00-05:00",
        },
        {"url": url, "title": "third", "publishedAt": "2020-01-01T00:00:00Z"},
        {"url": "", "title": "no link", "publishedAt": "2024-01-01T00:00:00Z"},
    ]
    load = loads.build_news_search_load(
        make_payloads_df(spark, "news", {"status": "ok", "articles": articles})
    )
    assert collect_sorted_rows(load.winners(), *load.table.data_columns) == [
        (md5(url), "", None, " .\tCuts", "", url, datetime(2024, 1, 2, 4), "\tCuts")
    ]
    assert collect_rejection_reasons(load.records) == ["bad_date", "missing_key"]


def test_parses_archive_articles(spark):
    articles = [
        {"url": "u1", "title": "\xa0Cuts\n", "seendate": "20200315T103000Z"},
        {"url": "u2", "title": " \t", "seendate": "20200315T103000Z"},
        {"url": "u3", "title": "Cuts", "seendate": "March 2020"},
    ]
    records = news_feeds.parse_archive_articles(
        make_payloads_df(spark, "archive", {"articles": articles}, "Slow down.")
    )
    assert collect_accepted_rows(records) == [
        (
            md5("u1"),
            "gdelt",
            "",
            "Cuts",
            "",
            "u1",
            datetime(2020, 3, 15, 10, 30),
            "Cuts",
        )
    ]
    assert collect_rejection_reasons(records) == [
        "missing_title",
        "bad_date",
        "not_json",
    ]


def test_forum_story_without_url_falls_back_to_thread_url(spark):
    hits = [
        {"objectID": "100", "title": "a", "url": "u", "created_at_i": 0},
        {"objectID": 101, "title": "b", "url": "", "created_at_i": 0},
        {"objectID": "102", "created_at_i": 0},
        {"title": "d", "created_at_i": 0},
    ]
    records = news_feeds.parse_forum_stories(
        make_payloads_df(spark, "forum", {"hits": hits}), "thread/"
    )
    assert_rows_equal(
        collect_accepted_rows(records, "article_id", "url"),
        [(md5(url), url) for url in ("u", "thread/101")],
    )
    assert collect_rejection_reasons(records) == ["missing_title", "missing_key"]


def test_url_dedup_prefers_earliest_month_then_archive_feed(spark):
    def make_story(url, published_date):
        epoch_seconds = (published_date - date(1970, 1, 1)).days * 86_400
        return {
            "url": url,
            "title": "t",
            "created_at_i": epoch_seconds,
            "seendate": f"{published_date:%Y%m%d}T000000Z",
        }

    forum_stories = [
        make_story("same", date(2024, 3, 1)),
        make_story("earlier", date(2024, 2, 29)),
        make_story("old", date(2019, 1, 1)),
    ]
    archive_articles = [
        make_story(url, date(2024, 3, 31)) for url in ("same", "earlier", "old")
    ]
    rows = [
        make_payload(1, "forum", {"hits": forum_stories}),
        make_payload(2, "archive", {"articles": archive_articles}),
    ]
    load = loads.build_news_history_load(
        make_table_df(spark, PAYLOADS, rows), date(2020, 1, 1), date(2024, 3, 31)
    )
    assert dict(collect_sorted_rows(load.winners(), "url", "feed")) == {
        "same": "archive",
        "earlier": "forum",
        "old": "archive",
    }
    assert collect_rejection_reasons(load.records) == ["outside_period"]


def test_each_layoff_payload_is_parsed_with_its_own_schema(spark):
    def make_table_body(columns, *rows):
        type_options = {"choices": {"s1": {"name": "One"}, "s2": {"name": "Two"}}}
        column_defs = [
            {
                "id": f"c{i}",
                "name": name,
                "type": column_type,
                "typeOptions": type_options,
            }
            for i, (name, column_type) in enumerate(columns.items())
        ]
        encoded_rows = [
            {"cellValuesByColumnId": {f"c{i}": cell for i, cell in enumerate(row)}}
            for row in rows
        ]
        return {"data": {"table": {"columns": column_defs, "rows": encoded_rows}}}

    first_body = make_table_body(
        {"Company": "text", "Date": "date", "# Laid Off": "number", "%": "number"},
        ["Acme", "2023-01-05T00:00:00.000Z", "100.0"],
        ["Acme ", "2026-02-30T00:00:00.000Z", "not known", 0.0005],
        [None, "2023-01-05", 5],
    )
    second_body = make_table_body(
        {
            "Location HQ": "multiSelect",
            "Stage": "select",
            "Notes": "text",
            "Company": "text",
        },
        [["s2", "gone", "s1"], "s1", "ignored", "B"],
        [["gone"], "gone", None, ""],
    )
    records = parse_layoff_events(
        make_payloads_df(spark, "layoffs", first_body, second_body)
    )
    assert_rows_equal(
        collect_accepted_rows(
            records, "layoff_id", "laid_off_count", "location_hq", "stage"
        ),
        [
            (md5("Acme_2023-01-05_100.0_"), 100, None, None),
            (md5("Acme ___0.0005"), None, None, None),
            (md5("B___"), None, "Two, One", "One"),
            (md5("___"), None, None, None),
        ],
    )
    assert collect_rejection_reasons(records) == ["missing_key"]


def test_postings_parser_prefers_seasonally_adjusted_index(spark):
    records = parse_postings_observations(
        make_payloads_df(
            spark,
            "postings_total",
            "DATE,index_NSA,visa_index,index_SA\n2020-02-01,1,2,3\nbad-date,1,2,3\n",
            "index_nsa,Report_Date,visa_index\r\n1,2020-02-02,2\r\n\r\n1,2020-02-03\r\n",
            "﻿date,index_nsa\n2020-02-04,1",
            "update,index\n2020-02-05,1",
            "date,level\n2020-02-06,1",
        )
    )
    assert collect_accepted_rows(records) == [
        ("US_TOTAL", date(2020, 2, 1), 3.0),
        ("US_TOTAL", date(2020, 2, 2), 2.0),
        ("US_TOTAL", date(2020, 2, 4), 1.0),
    ]
    assert collect_rejection_reasons(records) == [
        "bad_date",
        "bad_value",
        "bad_header: no date column",
        "bad_header: no value column",
    ]


def test_parses_quoted_sector_names(spark):
    sectors = [
        '" Café, ""Bar"" "',
        '"two\nlines"',
        '5" disks',
        "  ",
        '""',
        "long" * 50_000,
    ]
    body = '"Sector","date","index"\n' + "".join(
        f'{name},2020-02-01,"9"\n' for name in sectors
    )
    records = parse_postings_observations(
        make_payloads_df(spark, "postings_sector", body, "date,index\n2020-02-01,1")
    )
    expected = ['CAFÉ, "BAR"', "TWO\nLINES", '5" DISKS', "LONG" * 50_000]
    assert_rows_equal(
        collect_accepted_rows(records, "series_id"), [(name,) for name in expected]
    )
    assert collect_rejection_reasons(records) == [
        "missing_key",
        "missing_key",
        "bad_header: no sector column",
    ]


def test_rejects_sector_with_unterminated_quote(spark):
    body = 'date,index,sector\n2020-02-01,1,"Retail"\n2020-02-01,1,"Softw'
    records = parse_postings_observations(
        make_payloads_df(spark, "postings_sector", body)
    )
    assert (
        collect_accepted_rows(records, "series_id"),
        collect_rejection_reasons(records),
    ) == ([("RETAIL",)], ["missing_key"])


def test_postings_dedup_keeps_lowest_value(spark):
    bodies = [f"date,index\n2020-02-01,{value}" for value in (5, 3, 10)]
    values = collect_sorted_rows(
        loads.build_job_postings_load(
            make_payloads_df(spark, "postings_total", *bodies)
        ).winners(),
        "value",
    )
    assert values == [(3.0,)]


def test_parses_market_outcomes(spark):
    def make_market(market_id, **fields):
        return {
            "id": market_id,
            "question": "AI jobs up?",
            "outcomes": '["Yes", "No"]',
            **fields,
        }

    markets = [
        make_market(
            1,
            outcomePrices='["0.23", "0.77"]',
            volume="150000.5",
            endDate="2026-12-31T00:00:00Z",
        ),
        make_market(
            2, outcomes=["A", None, "C"], outcomePrices=["N/A", 0.1, 0.6], liquidity=""
        ),
        make_market(3, outcomePrices=[0.5]),
        make_market(4, outcomes="to be set", outcomePrices=[0.5, 0.5]),
        make_market(5, outcomePrices=[0.5, 0.5], volume="lots"),
        make_market(None, outcomePrices=[0.5, 0.5]),
        make_market(6, outcomePrices=[0.5, 0.5], question="Who wins the cup?"),
        make_market(7, outcomePrices=[0.5, 0.5], question=None),
    ]
    records = parse_market_outcomes(
        make_payloads_df(spark, "markets", markets, markets[0])
    )
    snapshot_date = date(2026, 6, 1)
    end_date = date(2026, 12, 31)
    assert collect_accepted_rows(records) == [
        ("1", "AI jobs up?", "No", 0.77, 150000.5, 0.0, end_date, snapshot_date),
        ("1", "AI jobs up?", "Yes", 0.23, 150000.5, 0.0, end_date, snapshot_date),
        ("2", "AI jobs up?", "C", 0.6, 0.0, 0.0, None, snapshot_date),
    ]
    assert collect_rejection_reasons(records) == [
        "bad_outcome",
        "bad_outcome",
        "bad_lists",
        "bad_lists",
        "bad_value",
        "missing_key",
        "no_records",
    ]


def test_rejected_payload_reports_first_matching_reason(spark):
    cases = [
        ("News", None, None, "unknown_feed"),
        ("news", " \n\xa0", None, "empty"),
        ("postings_total", None, None, "empty"),
        ("postings_sector", "date,index\n", None, "bad_header"),
        ("postings_total", "date,index\n", None, None),
        ("archive", '{"articles": [{"url": "cut sho', None, "not_json"),
        ("archive", '{"articles": [1]} and more', None, "not_json"),
        ("archive", '{"articles": [1]}]', None, "not_json"),
        ("archive", "{'articles': [1]}", None, "not_json"),
        ("markets", "[1], [2]", None, "not_json"),
        ("markets", '[1],"count":1', None, "not_json"),
        ("markets", '[1],"complete":true} junk', None, "not_json"),
        ("markets", '[1]],"complete":true} junk', None, "not_json"),
        ("fred", '{"observations": [1]},"count":1', "S", "not_json"),
        ("fred", '{"observations": [1]},"complete":true} junk', "S", "not_json"),
        ("news", "null", None, "bad_status"),
        ("fred", "{}", None, "no_request_key"),
        ("fred", '{"observations": "[1]"}', "S", "no_records"),
        ("markets", "[]", None, "no_records"),
        ("forum", '{"hits": [null]}', None, None),
        ("forum", '{"page": 1, "page": 2, "hits": [{"points": NaN}]}', None, None),
        ("forum", '{"hits": [1], "more": [1 2]}', None, "not_json"),
        ("forum", '{"data": 1, "hits": [1]}', None, None),
        (
            "jolts",
            '{"Results": [1], "status": "REQUEST_SUCCEEDED"}',
            None,
            "no_records",
        ),
    ]
    rows = [
        make_payload(i, feed, body, key) for i, (feed, body, key, _) in enumerate(cases)
    ]
    rejected_df = audit.find_rejected_payloads(make_table_df(spark, PAYLOADS, rows * 2))
    expected = [
        (i, body, reason) for i, (_, body, _, reason) in enumerate(cases) if reason
    ]
    assert_rows_equal(rejected_df.select("payload_id", "payload", "reason"), expected)
