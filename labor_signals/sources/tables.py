"""Schemas and keys of the input tables. Timestamps are timezone-naive and in UTC."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition: its name, ordered column types and key columns."""

    name: str
    types: dict[str, str]
    key: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    @property
    def data_columns(self) -> list[str]:
        """The column names, excluding `loaded_at`."""
        return [column for column in self.types if column != "loaded_at"]


def _raw_table(name: str, key: tuple[str, ...], **column_types: str) -> Table:
    """Define an insert-only table. Loads keep its key unique, but readers must not rely on that."""
    return Table(name, {**column_types, "loaded_at": "timestamp_ntz"}, key)


HEADLINES = _raw_table(
    "raw_news_headlines",
    key=("article_id",),
    article_id="string",
    source_name="string",
    author="string",
    title="string",
    description="string",
    url="string",
    published_at="timestamp_ntz",
    full_text="string",
)
LAYOFFS = _raw_table(
    "raw_layoffs",
    key=("layoff_id",),
    layoff_id="string",
    company="string",
    location_hq="string",
    industry="string",
    laid_off_count="bigint",
    percentage="double",
    laid_off_date="date",
    stage="string",
    funds_raised_m="double",
    country="string",
    source_url="string",
)
JOLTS = _raw_table(
    "raw_bls_jolts",
    key=("series_id", "year", "period"),
    series_id="string",
    year="int",
    period="string",
    period_name="string",
    value="double",
    footnotes="string",
    industry_code="string",
    industry_name="string",
)
CPS = _raw_table(
    "raw_bls_cps",
    key=("series_id", "year", "period"),
    series_id="string",
    year="int",
    period="string",
    period_name="string",
    value="double",
)
FRED = _raw_table(
    "raw_fred_series",
    key=("series_id", "observation_date"),
    series_id="string",
    observation_date="date",
    value="double",
)
PRICES = _raw_table(
    "raw_stock_prices",
    key=("ticker", "observation_date"),
    ticker="string",
    observation_date="date",
    close_val="double",
)
POSTINGS = _raw_table(
    "raw_job_postings",
    key=("series_id", "observation_date"),
    series_id="string",
    observation_date="date",
    value="double",
)
MARKETS = _raw_table(
    "raw_prediction_markets",
    key=("market_id", "outcome", "snapshot_date"),
    market_id="string",
    question="string",
    outcome="string",
    probability="double",
    volume="double",
    liquidity="double",
    end_date="date",
    snapshot_date="date",
)
RAW_TABLES = {
    table.name: table
    for table in (HEADLINES, LAYOFFS, JOLTS, CPS, FRED, PRICES, POSTINGS, MARKETS)
}

PAYLOADS = Table(
    "feed_payloads",
    {
        "payload_id": "bigint",
        "feed": "string",
        "request_key": "string",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
    key=("payload_id",),
)
HEADLINE_LABELS = Table(
    "headline_labels",
    {
        "article_id": "string",
        "category": "string",
        "ai_causal_flag": "boolean",
        "ipo_category": "string",
        "ipo_flag": "boolean",
        "holdout": "boolean",
    },
    key=("article_id",),
)
SEARCH_REQUESTS = Table(
    "search_requests",
    {
        "request_id": "bigint",
        "query_text": "string",
        "categories": "array<string>",
        "source_pick": "string",
        "date_from": "date",
        "date_to": "date",
    },
    key=("request_id",),
)
BACKFILL_REQUESTS = Table(
    "backfill_requests",
    {
        "backfill_id": "bigint",
        "from_date": "date",
        "to_date": "date",
        "full_history": "boolean",
        "requested_at": "timestamp_ntz",
    },
    key=("backfill_id",),
)
SUPPLIED_VECTORS = Table(
    "embeddings",
    {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
    key=("vec_id",),
)


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path under `data_dir`: a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from `data_dir` with its declared schema, avoiding schema inference."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table.name))
