"""End-to-end query tests on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime
from math import log, sqrt

import pytest

from labor_signals.analysis import queries as analysis
from labor_signals.ingest import queries as ingest
from labor_signals.marts import queries as marts
from labor_signals.plans import queries as plans
from labor_signals.presets import TOTAL_LAYOFFS
from labor_signals.search import queries as search
from tests.support import (
    DEFAULT_LOADED_AT,
    assert_rows_equal,
    make_headline,
    make_payload,
    write_data_dir,
)

JAN, FEB, MAR, APR, MAY, JUN = (date(2024, month, 1) for month in range(1, 7))
LATER_LOADED_AT = datetime(2026, 2, 1)


def make_series_row(series_id, day, value, loaded_at=DEFAULT_LOADED_AT):
    return {
        "series_id": series_id,
        "observation_date": day,
        "value": value,
        "loaded_at": loaded_at,
    }


def close(ticker, day, price, loaded_at=DEFAULT_LOADED_AT):
    return {
        "ticker": ticker,
        "observation_date": day,
        "close_val": price,
        "loaded_at": loaded_at,
    }


def make_jolts_row(series_id, period, value):
    return {"series_id": series_id, "year": 2024, "period": period, "value": value}


def make_layoff_row(layoff_id, day, count, company="Acme", **extra_fields):
    row = {
        "layoff_id": layoff_id,
        "company": company,
        "laid_off_date": day,
        "laid_off_count": count,
    }
    return row | extra_fields


def make_market_row(market_id, question, day, outcome, probability, volume=None):
    columns = (
        "market_id",
        "question",
        "snapshot_date",
        "outcome",
        "probability",
        "volume",
    )
    return dict(zip(columns, (market_id, question, day, outcome, probability, volume)))


def make_fred_payload(payload_id, series_id, **values_by_day):
    observations = [
        {"date": f"2024-01-{day[1:]}", "value": value}
        for day, value in values_by_day.items()
    ]
    return make_payload(payload_id, "fred", {"observations": observations}, series_id)


@pytest.fixture(scope="module")
def half_year(tmp_path_factory):
    """Return a data directory covering January to June 2024.

    Each month except May has 20 headlines, with fear shares of 10, 20, 10, 20 and 50 percent.
    Unemployment is reported for January to March, when tech layoffs total 100, 300 and 0.
    """
    fear_counts = {JAN: 2, FEB: 4, MAR: 2, APR: 4, JUN: 10}
    texts_by_month = {
        month: ["AI layoffs"] + ["Job cuts"] * (count - 1) + ["Rain"] * (20 - count)
        for month, count in fear_counts.items()
    }
    return write_data_dir(
        tmp_path_factory.mktemp("half-year"),
        raw_news_headlines=[
            make_headline(f"{month}-{i}", text, str(month))
            for month in texts_by_month
            for i, text in enumerate(texts_by_month[month])
        ],
        raw_fred_series=[
            *(
                make_series_row("UNRATE", *row)
                for row in ((JAN, 3.0), (FEB, 4.0), (MAR, 5.0))
            ),
            make_series_row("UNRATE", FEB, 1.0, LATER_LOADED_AT),
            make_series_row("UNRATE", FEB, 7.0, datetime(2026, 3, 1)),
            *(make_series_row("FEDFUNDS", month, 5.0) for month in (JAN, FEB)),
        ],
        raw_bls_jolts=[
            *(
                make_jolts_row(TOTAL_LAYOFFS, *row)
                for row in (("M01", 2.0), ("M03", 2.0), ("M13", 9.0))
            ),
            *(
                make_jolts_row("FALLS", *row)
                for row in (("M01", 9.0), ("M02", 1.0), ("M02", 5.0))
            ),
            *(make_jolts_row("FLAT", period, 1.0) for period in ("M01", "M02")),
        ],
        raw_layoffs=[
            make_layoff_row("a", JAN, 100, industry="Retail", stage="Seed"),
            *[make_layoff_row("b", FEB, 150, industry="Food")] * 2,
            make_layoff_row("c", FEB, 999, company=None),
            make_layoff_row("d", JUN, None, industry="Crypto"),
        ],
    )


def test_fear_vs_layoffs_and_outlet_spikes(spark, half_year):
    # June's baseline is the mean of 10, 20, 10 and 20. The spike threshold, two standard
    # deviations above it, is 26.5.
    expected = [
        (JAN, 20, 10.0, 5.0, None, False, 100),
        (FEB, 20, 20.0, 5.0, None, False, 300),
        (MAR, 20, 10.0, 5.0, None, False, None),
        (APR, 20, 20.0, 5.0, None, False, None),
        (JUN, 20, 50.0, 5.0, 15.0, True, 0),
    ]
    assert_rows_equal(analysis.fear_vs_layoffs(spark, half_year), expected)
    expected_by_outlet = [("Daily Example", *row[:3], *row[4:6]) for row in expected]
    assert_rows_equal(analysis.outlet_fear_spikes(spark, half_year), expected_by_outlet)


def test_yearly_summary_includes_only_reported_months(spark, half_year):
    expected = [(2024, 60, 100 * 8 / 60, 5.0, 400 / 3, (3 + 7 + 5) / 3)]
    assert_rows_equal(analysis.yearly_fear_summary(spark, half_year), expected)


def test_correlations(spark, half_year):
    # Deviations from the mean are proportional to (-1, 2, -1) for fear, (-1, 5, -4) for tech
    # layoffs, (1, -2, 1) for official layoffs and (-1, 0, 1) for mean unemployment.
    fear_tech_corr = 15 / sqrt(6 * 42)
    assert_rows_equal(
        analysis.fear_layoff_correlation(spark, half_year), [(3, -1.0, fear_tech_corr)]
    )
    assert_rows_equal(
        analysis.fear_layoff_correlation(spark, half_year, MAR), [(1, None, None)]
    )
    assert_rows_equal(
        analysis.layoff_correlation(spark, half_year), [(3, JAN, MAR, -fear_tech_corr)]
    )
    controls_df = analysis.layoff_control_correlations(spark, half_year)
    expected_controls = [
        ("unemployment_rate", 3, -3 / sqrt(2 * 42)),
        ("fed_funds_rate", 2, None),
    ]
    assert controls_df.count() == 9
    assert_rows_equal(controls_df.filter("month_count > 0"), expected_controls)
    expected_series = [("FALLS", 2, -1.0), ("FLAT", 2, None), (TOTAL_LAYOFFS, 1, None)]
    assert_rows_equal(
        analysis.series_layoff_correlations(spark, half_year), expected_series
    )


def test_layoff_rankings_and_trends(spark, half_year):
    expected_weekly = [(JAN, 100), (date(2024, 1, 29), 300), (date(2024, 5, 27), 0)]
    assert_rows_equal(analysis.weekly_layoff_trend(spark, half_year), expected_weekly)
    expected_groups = [("industry", 1, "Food", 300), ("industry", 2, "Retail", 100)]
    expected_groups += [("stage", 1, "Seed", 100)]
    assert_rows_equal(
        analysis.top_layoff_groups(spark, half_year, k=2), expected_groups
    )
    largest_df = analysis.largest_layoff_events(spark, half_year).select(
        "rank", "layoff_id"
    )
    assert_rows_equal(largest_df, [(1, "b"), (2, "b"), (3, "a"), (4, "d")])
    expected_january = [(JAN, "tech", 100.0), (JAN, "economy_tenth", 200.0)]
    assert_rows_equal(
        analysis.layoff_trend_comparison(spark, half_year, last=JAN), expected_january
    )


def test_latest_indicators_do_not_fall_back_to_another_month(spark, tmp_path):
    rows = [
        make_series_row("ICSA", date(2024, 2, 24), 200.0),
        make_series_row("ICSA", date(2024, 3, 9), 230.0),
        make_series_row("ICSA", date(2024, 3, 9), 999.0, LATER_LOADED_AT),
        make_series_row("UNRATE", FEB, 4.0),
        make_series_row("FEDFUNDS", FEB, 5.5),
        make_series_row("CPIAUCSL", JAN, 206.0),
        *(
            make_series_row("CPIAUCSL", date(2023, month, 1), 200.0)
            for month in range(1, 13)
        ),
    ]
    data_dir = write_data_dir(
        tmp_path,
        raw_fred_series=rows,
        raw_stock_prices=[
            close("^GSPC", FEB, 50.0),
            close("^GSPC", date(2024, 2, 9), 49.0),
        ],
        raw_prediction_markets=[
            make_market_row("m", "Recession?", day, "Yes", 0.25) for day in (JAN, JUN)
        ],
    )
    expected_indicators = [(date(2024, 3, 9), 230.0, 30.0, MAR, None, JUN, 0.25)]
    assert_rows_equal(analysis.latest_indicators(spark, data_dir), expected_indicators)
    expected_readings = [(JAN, 3.0, None, None, FEB, -2.0)]
    assert_rows_equal(
        analysis.latest_macro_readings(spark, data_dir), expected_readings
    )


def test_stock_returns_handle_reloaded_single_and_zero_closes(spark, tmp_path):
    jan_9 = date(2024, 1, 9)
    price_rows = [
        close("A", JAN, 10.0),
        close("A", jan_9, 12.0),
        close("A", jan_9, 18.0, LATER_LOADED_AT),
        close("A", date(2024, 1, 31), None),
        close("ZERO", JAN, 0.0),
        close("ZERO", jan_9, 5.0),
        close("LATE", jan_9, 7.0),
    ]
    data_dir = write_data_dir(tmp_path, raw_stock_prices=price_rows)
    expected_monthly = [("A", JAN, 12.0, 10.0, 20.0), ("LATE", JAN, 7.0, 7.0, 0.0)]
    expected_monthly += [("ZERO", JAN, 5.0, 0.0, None)]
    assert_rows_equal(
        marts.stock_monthly_performance(spark, data_dir), expected_monthly
    )
    expected_daily = [
        ("A", JAN, 10.0, 0.0),
        ("A", jan_9, 15.0, 50.0),
        ("LATE", jan_9, 7.0, None),
    ]
    expected_daily += [("ZERO", JAN, 0.0, None), ("ZERO", jan_9, 5.0, None)]
    assert_rows_equal(analysis.normalized_stock_prices(spark, data_dir), expected_daily)


def test_odds_prefer_yes_then_highest_probability_then_first_outcome(spark, tmp_path):
    jan_2 = date(2024, 1, 2)
    market_rows = [
        make_market_row("a", "Layoffs or RECESSION?", JAN, "YES", 0.25, 10.0),
        make_market_row("a", "Layoffs or RECESSION?", JAN, "No", 0.75, 10.0),
        make_market_row("a", "Layoffs or RECESSION?", jan_2, "Yes", None, 30.0),
        make_market_row("a", "Layoffs or RECESSION?", jan_2, "No", 0.5, 30.0),
        make_market_row("b", None, JAN, "Spring", 0.5, 7.0),
        make_market_row("b", None, JAN, "Autumn", 0.5),
        make_market_row("b", None, JAN, None, 0.5, 9.0),
    ]
    data_dir = write_data_dir(tmp_path, raw_prediction_markets=market_rows)
    expected = [
        (JAN, "recession", 0.375, 0.5, 1, 40.0),
        (JAN, "other", 0.5, 0.5, 1, None),
    ]
    assert_rows_equal(
        marts.monthly_prediction_market_sentiment(spark, data_dir), expected
    )


def test_prompts_round_half_away_from_zero_and_render_nulls_as_na(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        raw_fred_series=[
            make_series_row("UNRATE", JAN, 4.05),
            make_series_row("PAYEMS", JAN, 158_000.5),
        ],
        raw_stock_prices=[
            close("QQQ", JAN, 1000.0),
            close("QQQ", date(2024, 1, 9), 999.9),
        ],
        raw_prediction_markets=[make_market_row("m", "Recession?", JAN, "Yes", 0.285)],
    )
    expected_prompt = (
        "2024-01-01: unemployment 4.1%, payrolls 158,001K, layoffs N/AK, tech layoffs 0, "
        "QQQ +0.0%, IPO headlines 0, recession odds 29%."
    )
    assert_rows_equal(
        marts.render_digest_prompts(spark, data_dir), [(JAN, expected_prompt)]
    )


def test_bm25_scores(spark, tmp_path):
    texts = [
        "cuts cuts at the big plant",
        "job cuts",
        "Job cuts",
        "",
        "rain today all day long",
    ]
    data_dir = write_data_dir(
        tmp_path,
        raw_news_headlines=[make_headline(i, text) for i, text in enumerate(texts)],
        search_requests=[{"request_id": 1, "query_text": "cuts CUTS plant unheard"}],
    )
    # Five documents with an average length of 3; document frequency is 3 for 'cuts', 1 for 'plant'.
    idf_cuts = log(1 + 2.5 / 3.5)
    idf_plant = log(1 + 4.5 / 1.5)
    long_doc_score = idf_cuts * 2.2 * 2 / (2 + 1.2 * 1.75) + idf_plant * 2.2 / (
        1 + 1.2 * 1.75
    )
    short_doc_score = idf_cuts * 2.2 / (1 + 1.2 * 0.75)
    expected = [
        (1, 1, "0", long_doc_score),
        (1, 2, "1", short_doc_score),
        (1, 3, "2", short_doc_score),
    ]
    assert_rows_equal(
        search.keyword_search(spark, data_dir).drop("full_text"), expected
    )


def test_load_audit_and_refresh_jobs_agree_on_new_rows(spark, tmp_path):
    jan_6 = date(2024, 1, 6)
    jan_20 = date(2024, 1, 20)
    data_dir = write_data_dir(
        tmp_path,
        raw_fred_series=[make_series_row("ICSA", jan_6, 200.0)] * 2
        + [make_series_row("ICSA", None, 1.0)],
        feed_payloads=[
            make_fred_payload(1, "ICSA", d06="201", d13=".", d20="220"),
            make_fred_payload(2, "ICSA", d20="221"),
            make_fred_payload(3, "UNRATE", d01="3.7"),
            make_fred_payload(4, "UNRATE", d01="9.9"),
            make_payload(
                5, "postings_total", "date,index\n2024-02-01,101\n2024-02-01,99\n"
            ),
        ],
    )
    expected_audit = [("raw_fred_series", JAN, 4, 3, 2, JAN, jan_20)]
    expected_audit += [("raw_job_postings", FEB, 1, 1, 1, FEB, FEB)]
    assert_rows_equal(ingest.load_audit(spark, data_dir), expected_audit)
    expected_weekly = [("raw_fred_series", "ICSA", 2, 5, jan_6, jan_20)]
    expected_weekly += [("raw_job_postings", "US_TOTAL", 1, 1, FEB, FEB)]
    assert_rows_equal(plans.weekly_refresh(spark, data_dir), expected_weekly)
    metrics_df = plans.monthly_refresh(spark, data_dir).drop(
        "narrative_digest", "ipo_market_digest"
    )
    assert_rows_equal(metrics_df, [(JAN, 3.7, None, None, None, 0, None, 0, None)])


def test_event_coverage_matches_company_name_tokens_within_14_days(spark, tmp_path):
    event_date = date(2024, 3, 15)
    data_dir = write_data_dir(
        tmp_path,
        raw_layoffs=[
            make_layoff_row("a", event_date, 40, "Blue Oak, Inc."),
            make_layoff_row("a", JAN, 1, "Other", loaded_at=LATER_LOADED_AT),
            make_layoff_row("b", event_date, None, "Labs Inc"),
            make_layoff_row("c", APR, 5, "OAK"),
        ],
        raw_news_headlines=[
            make_headline(1, "Blue Oak layoffs", "2024-02-29T23:59:59"),
            make_headline(3, "oak, blue and oak: AI layoffs", "2024-03-01"),
            make_headline(2, "Blue Oak Labs Inc is hiring", "2024-03-01"),
            make_headline(4, "Blue Oak job cuts", "2024-03-29T23:59:59"),
            make_headline(5, "Blue Oakland layoffs", "2024-03-15"),
        ],
    )
    assert_rows_equal(
        analysis.layoff_event_coverage(spark, data_dir),
        [
            ("a", "Blue Oak, Inc.", event_date, 40, 3, 2, 1, "2"),
            ("b", "Labs Inc", event_date, None, 0, 0, 0, None),
            ("c", "OAK", APR, 5, 1, 1, 0, "4"),
        ],
    )


def test_proxy_panel_requires_news_or_return_and_skips_odds_only_months(
    spark, tmp_path
):
    # The headlines and odds that mention real companies are synthetic test data.
    jan_9 = date(2024, 1, 9)
    data_dir = write_data_dir(
        tmp_path,
        raw_news_headlines=[make_headline(1, "SpaceX debut", "2024-02-01")],
        raw_stock_prices=[
            *(close("A", day, price) for day, price in ((JAN, 10.0), (jan_9, 11.0))),
            *(
                close("^GSPC", day, price)
                for day, price in ((JAN, 100.0), (jan_9, 104.0))
            ),
        ],
        raw_prediction_markets=[
            make_market_row("m", "SpaceX IPO?", day, "Yes", 0.5) for day in (FEB, MAR)
        ],
    )
    assert_rows_equal(
        analysis.ipo_proxy_panel(spark, data_dir, {"SpaceX": ("A", "B")}),
        [
            ("SpaceX", "A", JAN, 0, 0, 0, 10.0, 6.0, None),
            ("SpaceX", "A", FEB, 1, 1, 0, None, None, 0.5),
            ("SpaceX", "B", FEB, 1, 1, 0, None, None, 0.5),
        ],
    )


def test_calendar_yoy_requires_same_month_in_prior_year(spark, tmp_path):
    values = {(2019, 1): 50.0, (2019, 4): 0.0, (2019, 6): 9.0, (2020, 1): 55.0}
    values |= {(2020, 4): 3.0, (2020, 7): 4.0}
    rows = [
        make_series_row("Q", date(*year_month, 1), value)
        for year_month, value in values.items()
    ]
    yoy_df = analysis.series_calendar_yoy(
        spark, write_data_dir(tmp_path, raw_fred_series=rows)
    )
    assert_rows_equal(
        yoy_df.select("value", "yoy_pct"), [(55.0, 10.0), (3.0, None), (4.0, None)]
    )


@pytest.fixture(scope="module")
def charted(tmp_path_factory):
    """Return a data directory with a few rows in each table used by the chart and list queries."""
    return write_data_dir(
        tmp_path_factory.mktemp("charted"),
        raw_news_headlines=[
            make_headline(1, "OpenAI IPO delay", "2024-01-02", "Wire"),
            make_headline(
                2, "Tech layoffs hit tripod makers", "2024-01-03", "Hacker News"
            ),
            make_headline(3, "Fintech layoffs", "2024-01-04"),
        ],
        raw_fred_series=[
            *(
                make_series_row("ICSA", *row)
                for row in ((date(2022, 11, 30), 200.0), (FEB, 230.0))
            ),
            make_series_row("ICSA", FEB, 999.0, LATER_LOADED_AT),
            make_series_row("UNRATE", JAN, 4.0),
        ],
        raw_bls_jolts=[
            *(
                make_jolts_row("JTS510000000000000LDL", "M01", value)
                for value in (10.0, 30.0)
            ),
            *(
                make_jolts_row("JTS000000000000000HIL", period, 5.0)
                for period in ("M02", "M13")
            ),
        ],
        raw_job_postings=[
            make_series_row("SOFTWARE QA", JAN, 80.0),
            make_series_row("X", date(2019, 5, 1), None),
        ],
        raw_stock_prices=[close("QQQ", JAN, 100.0), close("QQQ", FEB, 110.0)],
        raw_prediction_markets=[
            make_market_row(market_id, "Recession?", JAN, "Yes", odds)
            for market_id, odds in (("a", 0.2), ("b", 0.4))
        ],
    )


IPO_DELAY_ROW = (
    "1",
    "OpenAI",
    "ipo_pessimism",
    "OpenAI IPO delay",
    "Wire",
    datetime(2024, 1, 2),
)
TRIPOD_HEADLINE = "Tech layoffs hit tripod makers"


def test_milestone_date_is_included_in_after_window(spark, half_year):
    result_df = analysis.milestone_before_after(
        spark, half_year, {FEB: "event"}, span_days=31
    )
    expected = [
        ("fear_share_pct", "mainstream_press", 20, 40, 10.0, 15.0),
        ("ai_causal_share_pct", "mainstream_press", 20, 40, 5.0, 5.0),
        ("tech_layoffs", "Retail", 1, 0, 100.0, 0.0),
        ("tech_layoffs", "Food", 0, 2, 0.0, 300.0),
    ]
    assert_rows_equal(result_df, [(FEB, "event", *row) for row in expected])


def test_revisions_include_only_newer_changed_values(spark, tmp_path):
    stored_values = {1: 5.0, 2: None, 3: 7.0, 4: 1.0}
    data_dir = write_data_dir(
        tmp_path,
        raw_fred_series=[
            *(
                make_series_row("S", date(2024, 1, day), value)
                for day, value in stored_values.items()
            ),
            make_series_row("S", date(2024, 1, 5), 1.0, datetime(2026, 6, 2)),
        ],
        feed_payloads=[
            make_fred_payload(1, "S", d01="9", d02="2", d03="8", d05="3", d06="4"),
            make_fred_payload(2, "S", d01="6", d02=".", d03="7", d04="."),
        ],
    )
    expected = [("2024-01-01", 5.0, 6.0, 1.0, 2), ("2024-01-02", None, 2.0, None, 1)]
    result_df = ingest.ignored_revisions(spark, data_dir)
    assert_rows_equal(result_df, [("raw_fred_series", "S", *row) for row in expected])


def test_news_catch_up_prefers_archive_for_duplicate_urls(spark, tmp_path):
    archive_article = {"url": "a", "title": "Job cuts", "seendate": "20260601T000000Z"}
    news_articles = [
        {"url": url, "title": "Rain", "publishedAt": f"2026-06-{day}T00:00:00Z"}
        for url, day in (("a", 10), ("b", 22), ("c", 22), ("too late", 23))
    ]
    data_dir = write_data_dir(
        tmp_path,
        raw_news_headlines=[make_headline(1, "Rain", "2026-06-05")],
        feed_payloads=[
            make_payload(1, "news", {"status": "ok", "articles": news_articles}),
            make_payload(2, "archive", {"articles": [archive_article]}),
        ],
    )
    expected = (date(2026, 6, 1), "mainstream_press", 4, 1, 2, 0.0, 25.0, 0.0)
    assert_rows_equal(plans.catch_up_news(spark, data_dir), [expected])
