from dataclasses import replace

import pytest
from labor_signals.ingest import expected_sql, loads, queries, receipts
from labor_signals.ingest.receipts import ECONOMY, load_incremental
from labor_signals.plans.refresh import RefreshPipeline
from labor_signals.sources.tables import FRED, PAYLOADS, read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_payload,
    get_physical_plan,
    make_table_df,
    write_data_dir,
)


def make_fred_payload(payload_id, *days, series="ICSA", **kwargs):
    """Build a synthetic FRED payload whose value on each given day of May 2026 is its ID."""
    observations = [
        {"date": f"2026-05-{day:02d}", "value": str(payload_id)} for day in days
    ]
    return make_payload(
        payload_id, "fred", {"observations": observations}, series, **kwargs
    )


def load_and_get_counts(warehouse, payloads, **options):
    payloads_df = make_table_df(warehouse.spark, PAYLOADS, payloads)
    return tuple(
        load_incremental(warehouse, ECONOMY, payloads_df, **options).report().first()
    )[1:]


def read_stored_values(warehouse):
    return warehouse.read(FRED.name).selectExpr("day(observation_date)", "int(value)")


def test_refresh_sessions_match_sql(spark, any_dir):
    report_df = queries.feed_refresh_sessions(spark, any_dir)
    assert_matches_sql(report_df, expected_sql.FEED_SESSION_COUNTS, any_dir)


def test_loads_late_payloads_and_skips_processed_and_duplicate_ones(warehouse):
    first_batch = [
        make_fred_payload(5, 1, 2),
        make_fred_payload(5, 1, 2),
        make_payload(6, "fred", "<html>", "ICSA"),
    ]
    assert load_and_get_counts(warehouse, first_batch) == (2, 0, 2)
    second_batch = [
        *first_batch,
        make_fred_payload(2, 2, 3),
        make_fred_payload(5, 4, fetched="2026-06-02T08:00"),
    ]
    assert load_and_get_counts(warehouse, second_batch) == (2, 2, 2)
    version = warehouse.version(FRED.name)
    assert (
        load_and_get_counts(warehouse, second_batch) == (0, 4, 0)
        and warehouse.version(FRED.name) == version
    )
    assert_rows_equal(read_stored_values(warehouse), [(1, 5), (2, 5), (3, 2), (4, 5)])
    assert_rows_equal(warehouse.read(loads.REJECTS_TABLE).select("payload_id"), [(6,)])


def test_only_new_payloads_are_parsed_and_id_filter_is_pushed_down(
    spark, warehouse, tmp_path
):
    parser_inputs = []
    spy_feed = replace(
        ECONOMY,
        make_load=lambda new_df: parser_inputs.append(new_df)
        or ECONOMY.make_load(new_df),
    )
    payloads = [make_fred_payload(i, i) for i in range(1, 21)]
    payloads_df = read_table(
        spark, write_data_dir(tmp_path / "data", feed_payloads=payloads), PAYLOADS
    )
    for batch_df in (payloads_df.filter("payload_id < 19"), payloads_df):
        load_incremental(warehouse, spy_feed, batch_df)
    assert [df.count() for df in parser_inputs] == [18, 2]
    assert ">= 19" in get_physical_plan(parser_inputs[1])


def test_no_receipt_is_written_if_interrupted_before_saving_rejects(
    warehouse, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    payloads = [
        make_fred_payload(1, 1),
        make_fred_payload(2, 2),
        make_payload(3, "fred", "", "ICSA"),
    ]
    load_and_get_counts(warehouse, payloads[:1])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loads.LoadSpec, "keep_rejects", interrupt)
        load_and_get_counts(warehouse, payloads)
    assert load_and_get_counts(warehouse, payloads)[:2] == (2, 1)
    assert_rows_equal(read_stored_values(warehouse), [(1, 1), (2, 2)])
    assert warehouse.read(loads.REJECTS_TABLE).count() == 1


def test_reprocesses_all_payloads_on_request_or_after_table_overwrite(warehouse):
    payloads = [make_fred_payload(1, 1, 2)]
    load_and_get_counts(warehouse, payloads)
    assert load_and_get_counts(warehouse, payloads, reopen=True) == (1, 0, 0)
    warehouse.replace(
        FRED.name, warehouse.read(FRED.name).filter("day(observation_date) = 1")
    )
    assert load_and_get_counts(warehouse, payloads) == (1, 0, 1)


def test_weekly_refresh_leaves_monthly_series_unprocessed(spark, warehouse):
    payloads = [make_fred_payload(1, 1), make_fred_payload(2, 1, series="UNRATE")]
    RefreshPipeline(warehouse).weekly(make_table_df(spark, PAYLOADS, payloads))
    assert warehouse.read(receipts.POSTINGS.receipts_table).isEmpty()
    assert load_and_get_counts(warehouse, payloads) == (1, 1, 1)
