import csv
import json
from datetime import date, datetime
from pathlib import Path

import pytest

from labor_signals.sources import expected_sql, files, queries
from tests.support import assert_matches_sql, assert_rows_equal, make_df, settings

EDGE_CASE_TEXTS = [
    None,
    "",
    '""',
    " a ",
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "a\\",
    '\\"',
    "#x",
    "\t",
    "📉é",
    "null",
]


@pytest.fixture
def awkward_rows(spark):
    rows = [
        (
            text,
            2**53 + 1,
            0.0005,
            date(2024, 2, 29),
            datetime(2024, 3, 10, 2, 30, 0, 123_456),
            text,
        )
        for text in EDGE_CASE_TEXTS
    ]
    schema = (
        "first string, n bigint, x double, day date, time timestamp_ntz, last string"
    )
    return make_df(spark, schema, [*rows, *rows, (None,) * 6])


def test_json_arrays_round_trip(spark, awkward_rows, tmp_path):
    output_dir = str(tmp_path / "json")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        files.write_json_arrays(awkward_rows.coalesce(1), output_dir)
    rows_per_file = [
        len(json.loads(path.read_text()))
        for path in sorted(Path(output_dir).glob("part-*"))
    ]
    assert rows_per_file == [10, 10, 9]
    assert_rows_equal(
        files.read_json_arrays(spark, output_dir, awkward_rows.schema), awkward_rows
    )


def test_csv_round_trip(spark, awkward_rows, tmp_path):
    output_dir = str(tmp_path / "csv")
    files.write_csv(awkward_rows, output_dir)
    for path in Path(output_dir).glob("part-*"):
        with path.open(newline="") as csv_file:
            assert next(csv.reader(csv_file)) == awkward_rows.columns
    assert_rows_equal(
        files.read_csv(spark, output_dir, awkward_rows.schema), awkward_rows
    )


def test_reads_files_written_by_external_systems(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'k,v\r\n"",1\r\n,2\r\n"x ""y""",\r\n')
    (tmp_path / "a.json").write_text(
        '[\n  {\n "k": "a", "v": null},\n {"v": 2, "more": 1}\n]'
    )
    csv_df = files.read_csv(spark, str(tmp_path / "a.csv"), "k string, v int")
    json_df = files.read_json_arrays(spark, str(tmp_path / "a.json"), "k string, v int")
    assert_rows_equal(csv_df, [("", 1), (None, 2), ('x "y"', None)])
    assert_rows_equal(json_df, [("a", None), (None, 2)])


def test_staged_tables_match_source(spark, any_dir):
    json_df = queries.scan_json_files(spark, any_dir)
    csv_df = queries.scan_csv_files(spark, any_dir)
    assert all(len(df.inputFiles()) > 1 or df.isEmpty() for df in (json_df, csv_df))
    assert_matches_sql(json_df, expected_sql.LAYOFFS_AS_STAGED, any_dir)
    assert_matches_sql(csv_df, expected_sql.HEADLINES_AS_STAGED, any_dir)
