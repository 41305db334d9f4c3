from datetime import date

import pytest

from labor_signals.analysis import fear, queries
from labor_signals.marts import news
from labor_signals.marts.build import build_marts
from labor_signals.marts.inputs import open_inputs
from labor_signals.storage.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
)

FREE_TEXT_OUTPUTS = (
    "theme_excerpt",
    "standard_digest",
    "ipo_market_digest",
    "ipo_theme_summary",
)


@pytest.fixture(scope="module")
def built_from_odd_rows(spark, odd_dir):
    warehouse = Warehouse.scratch(spark, odd_dir)
    build_marts(warehouse)
    return warehouse


@pytest.mark.parametrize(
    ("fifth_month_size", "spike_months"), [(20, [5, 9]), (19, [9])]
)
def test_low_volume_month_is_not_flagged_but_counts_toward_baseline(
    spark, fifth_month_size, spike_months
):
    shares = enumerate([10, 12, 11, 13, 30, 12, 11, 10, 50], start=1)
    rows = [
        (month, fifth_month_size if month == 5 else 20, share)
        for month, share in shares
    ]
    flagged_df = fear.add_spike_flags(
        make_df(spark, "month int, headline_count int, fear_share_pct double", rows)
    )
    spikes = flagged_df.filter("is_spike").orderBy("month").collect()
    assert [row.month for row in spikes] == spike_months
    assert spikes[-1].threshold == pytest.approx(29.823, abs=1e-3)


def test_rollup_weights_fear_share_by_headline_count(spark):
    schema = (
        "month int, headline_count int, fear_headline_count int, ai_causal_count int"
    )
    rollup_df = news.roll_up_fear_counts(
        make_df(spark, schema, [(1, 10, 1, 0), (1, 90, 45, 0)]), ["month"]
    )
    assert collect_sorted_rows(rollup_df, "fear_share_pct") == [(46.0,)]


def test_spikes_are_annotated_with_monthly_themes(spark, small_dir):
    summaries = dict(
        collect_sorted_rows(
            open_inputs(spark, small_dir).themes(), "month", "theme_summary"
        )
    )
    spikes = queries.fear_spikes_annotated(spark, small_dir).collect()
    assert [spike.position for spike in spikes] == list(range(1, len(spikes) + 1))
    assert spikes and all(
        spike.theme_excerpt == summaries[spike.month][:500] for spike in spikes
    )


def test_returns_are_rebased_to_first_month_in_range(spark, tiny_dir):
    start_month = date(2022, 11, 1)
    end_month = date(2023, 6, 1)
    monthly_returns = collect_sorted_rows(
        queries.market_vs_tech_rebased(spark, tiny_dir, start_month, end_month)
    )
    assert monthly_returns[0][1:] == (0.0, 0.0)
    assert start_month <= monthly_returns[0][0] < monthly_returns[-1][0] <= end_month
    correlation_df = queries.layoff_correlation(spark, tiny_dir, start_month, end_month)
    assert_rows_equal(
        correlation_df.drop("corr_bls_tech"), [(8, start_month, end_month)]
    )


def test_digest_can_be_filtered_to_one_month(spark, tiny_dir):
    (digest,) = queries.digest_by_month(spark, tiny_dir, date(2023, 1, 17)).collect()
    assert (digest.month, digest.position) == (date(2023, 1, 1), 1)
    assert digest.standard_digest.startswith("In January 2023")
