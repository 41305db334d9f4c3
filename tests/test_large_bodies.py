"""Tests for chunked parsing of large exports. All payloads, even malformed ones, are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from labor_signals.sources.layoff_feed import parse_layoff_events
from labor_signals.sources.postings_feed import parse_postings_observations
from labor_signals.sources.tables import PAYLOADS
from tests.support import (
    assert_rows_equal,
    make_payload,
    collect_sorted_rows,
    make_table_df,
)


def make_postings_payload(count):
    def make_csv_line(i):
        sector = f'"sector\r\n{i % 41}, ""x"""' if i % 7 == 0 else f"sector {i % 41}"
        day = date(2013, 1, 1) + timedelta(i // 41)
        return f"{day},{sector},{'n/a' if i % 10 == 3 else i}" + "\r\n" * (1 + i % 3)

    return make_payload(
        1,
        "postings_sector",
        "date,sector,index\n" + "".join(map(make_csv_line, range(count))),
    )


def make_layoffs_payload(count):
    stage_column = {"id": "s", "name": "Stage", "type": "select"}
    columns = [
        {"id": "c", "name": "Company", "type": "text"},
        {"id": "n", "name": "# Laid Off", "type": "number"},
        {**stage_column, "typeOptions": {"choices": {"x": {"name": "Seed"}}}},
    ]
    cell_values = (
        {"c": None if i % 10 == 3 else "Acme", "n": i, "s": "x"} for i in range(count)
    )
    rows = [{"cellValuesByColumnId": row} for row in cell_values]
    return make_payload(
        1, "layoffs", {"data": {"table": {"columns": columns, "rows": rows}}}
    )


EXPORT_CASES = [
    (parse_postings_observations, make_postings_payload, "value"),
    (parse_layoff_events, make_layoffs_payload, "laid_off_count"),
]


@pytest.mark.parametrize(("decode", "export", "number"), EXPORT_CASES)
def test_large_payload_is_parsed_across_multiple_partitions(
    spark, decode, export, number
):
    records_df = decode(make_table_df(spark, PAYLOADS, [export(200_000)]))
    record_index = F.col("position")[0]
    is_correct = F.when(F.isnull("reason"), F.col(number) == record_index).otherwise(
        record_index % 10 == 3
    )
    by_partition = records_df.groupBy(F.spark_partition_id())
    _, partition_sizes, correct_counts, reject_counts = zip(
        *by_partition.agg(
            F.count("*"), F.count_if(is_correct), F.count("reason")
        ).collect()
    )
    assert (sum(partition_sizes), sum(correct_counts), sum(reject_counts)) == (
        200_000,
        200_000,
        20_000,
    )
    assert max(partition_sizes) < 50_000


@pytest.mark.parametrize(("decode", "export", "number"), EXPORT_CASES)
def test_chunk_size_does_not_affect_records_or_rejects(spark, decode, export, number):
    complete = export(24)
    truncated = {**complete, "payload_id": 2, "payload": complete["payload"][:260]}
    payloads_df = make_table_df(
        spark, PAYLOADS, [complete, truncated, {**export(0), "payload_id": 3}]
    )
    expected = collect_sorted_rows(decode(payloads_df))
    for chunk_size in (1, 5):
        assert_rows_equal(decode(payloads_df, chunk_size), expected)
