"""Helpers for building small test tables and comparing results with DuckDB or each other."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession

from labor_signals.sources import tables
from labor_signals.sources.tables import Table

INPUT_TABLES = (
    *tables.RAW_TABLES.values(),
    tables.PAYLOADS,
    tables.HEADLINE_LABELS,
    tables.SEARCH_REQUESTS,
    tables.BACKFILL_REQUESTS,
    tables.SUPPLIED_VECTORS,
)
DEFAULT_LOADED_AT = datetime(2026, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as 'name string, size int'."""
    types = dict(field.split() for field in schema.split(","))
    return spark.createDataFrame(
        _to_arrow_table(types, [dict(zip(types, row, strict=True)) for row in rows]),
        schema,
    )


def make_table_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema. Omitted columns are null, except `loaded_at`."""
    return spark.createDataFrame(
        _to_arrow_table(table.types, _with_load_time(rows)), table.schema
    )


def write_data_dir(output_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write each input table as Parquet and return the directory. Omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        rows = _with_load_time(rows_by_table.pop(table.name, ()))
        pq.write_table(
            _to_arrow_table(table.types, rows), output_dir / f"{table.name}.parquet"
        )
    assert not rows_by_table
    return str(output_dir)


def make_headline(
    article_id,
    text,
    published="2024-03-05",
    source="Daily Example",
    loaded=DEFAULT_LOADED_AT,
) -> dict:
    """Build a synthetic raw headline row. Timestamps may be given as ISO strings."""
    return {
        "article_id": str(article_id),
        "full_text": text,
        "published_at": _to_datetime(published),
        "source_name": source,
        "loaded_at": _to_datetime(loaded),
    }


def make_payload(payload_id, feed, body, key=None, fetched="2026-06-01T12:00") -> dict:
    """Build a raw payload row. The body is JSON-encoded unless it is a string or None."""
    return {
        "payload_id": payload_id,
        "feed": feed,
        "request_key": key,
        "fetched_at": _to_datetime(fetched),
        "payload": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def tokenize_words(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{Nd}]+", text.lower())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(map(tuple, selected_df.collect()))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    left, right = (
        collect_sorted_rows(rows) if isinstance(rows, DataFrame) else _sort_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(left) == len(
        right
    ), f"surplus rows: {(left[len(right):] or right[len(left):])[:3]}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ignored_columns=()
) -> None:
    """Assert that `df`, excluding `ignored_columns`, matches the DuckDB query's schema and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(tables.table_path(data_dir, table.name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table.name)
        expected = pa.table(connection.sql(sql))
    actual_df = df.drop(*ignored_columns)
    actual_schema = [(name, _ARROW_TYPES[dtype]) for name, dtype in actual_df.dtypes]
    assert actual_schema == [(field.name, field.type) for field in expected.schema]
    assert_rows_equal(actual_df, zip(*expected.to_pydict().values()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, options: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_datetime(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def _with_load_time(rows: Iterable[dict]) -> list[dict]:
    return [{"loaded_at": DEFAULT_LOADED_AT, **row} for row in rows]


def _to_arrow_table(types: dict[str, str], rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[types[name]] for name in types})
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return non_float_key, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
