"""Definitions of the twelve marts, their dependencies, and the warehouse build logic."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.concurrency import Step, run_steps
from labor_signals.functions.dates import is_in_date_range
from labor_signals.marts import (
    digests,
    economy,
    layoffs,
    markets,
    news,
    staging,
    themes,
)
from labor_signals.models.generation import TextGenerator
from labor_signals.models.identity import require_same_model
from labor_signals.models.scorers import KEYWORD_SCORER, Scorer
from labor_signals.operators.incremental import enrich_new
from labor_signals.presets import ANALYSIS_START
from labor_signals.sources.tables import RAW_TABLES
from labor_signals.storage.folders import MaterializedRows
from labor_signals.storage.warehouse import Warehouse


@dataclass(frozen=True)
class BuildSettings:
    """Configuration options for a mart build.

    `scorer` labels and embeds articles, and `writer`, if set, generates summaries and narratives.
    `loaded_before` limits raw rows to those loaded before that date, for a point-in-time build.
    `phrases` makes the monthly themes, and therefore the digests, use mined phrases instead of words.
    """

    start: date = ANALYSIS_START
    scorer: Scorer = KEYWORD_SCORER
    writer: TextGenerator | None = None
    fill_missing: bool = True
    loaded_before: date | None = None
    phrases: bool = False


@dataclass(frozen=True)
class Mart:
    """A mart definition. `query` receives the sources in `reads` and the settings named in `uses`.

    A mart is fully refreshed unless it has an `enrich` step. In that case it is incremental: only
    new articles are appended, so model inference runs once per article.
    """

    query: Callable[..., DataFrame]
    reads: Sequence[str]
    uses: Sequence[str] = ()
    enrich: Callable[[DataFrame, Scorer], DataFrame] | None = None
    cadence: str = "daily"


def _build_economic_digest(
    *input_dfs: DataFrame, writer: TextGenerator | None
) -> DataFrame:
    return digests.economic_digest(digests.economic_figures(*input_dfs), writer)


def _build_integrated_digest(
    *input_dfs: DataFrame, writer: TextGenerator | None, fill_missing: bool
) -> DataFrame:
    return digests.integrated_digest(
        digests.integrated_figures(*input_dfs), writer, fill_missing
    )


# Marts are listed in dependency order. Only `news_classified` deduplicates reloaded headlines;
# the other article marts derive their rows from it.
MARTS = {
    "news_classified": Mart(
        news.get_first_versions, ["stg_news_headlines"], enrich=news.classify
    ),
    "news_embeddings": Mart(lambda df: df, ["news_classified"], enrich=news.embed),
    "news_ipo_classified": Mart(
        news.listing_articles, ["news_classified"], enrich=news.classify_listings
    ),
    "layoffs_clean": Mart(layoffs.clean_events, ["stg_layoffs"]),
    "stock_monthly_performance": Mart(
        markets.monthly_performance, ["stg_stock_prices"]
    ),
    "macro_monthly": Mart(
        economy.macro_panel,
        [
            "raw_fred_series",
            "stg_bls_cps",
            "stg_job_postings",
            "stock_monthly_performance",
        ],
        uses=["start"],
    ),
    "monthly_news_fear_index": Mart(news.fear_index, ["news_classified"]),
    "monthly_prediction_market_sentiment": Mart(
        markets.monthly_odds, ["stg_prediction_markets"]
    ),
    "monthly_sentiment_themes": Mart(
        themes.sentiment_themes,
        ["news_classified"],
        uses=["writer", "phrases"],
        cadence="monthly",
    ),
    "monthly_ipo_sentiment": Mart(
        themes.listing_sentiment,
        ["news_ipo_classified"],
        uses=["writer", "phrases"],
        cadence="monthly",
    ),
    "monthly_digest": Mart(
        _build_economic_digest,
        ["stg_fred_series", "stg_bls_jolts", "monthly_sentiment_themes"],
        uses=["writer"],
        cadence="monthly",
    ),
    "monthly_integrated_digest": Mart(
        _build_integrated_digest,
        [
            "stg_fred_series",
            "stg_bls_jolts",
            "layoffs_clean",
            "stock_monthly_performance",
            "monthly_ipo_sentiment",
            "monthly_prediction_market_sentiment",
        ],
        uses=["writer", "fill_missing"],
        cadence="monthly",
    ),
}
ARTICLE_MARTS = tuple(name for name, mart in MARTS.items() if mart.enrich)


def marts_for_cadence(cadence: str | None) -> list[str]:
    """Return the names of the 'daily' or 'monthly' marts, or of all marts if `cadence` is None."""
    mart_names = [
        name for name, mart in MARTS.items() if cadence in (None, mart.cadence)
    ]
    if not mart_names:
        raise ValueError(f"no mart has the cadence {cadence!r}")
    return mart_names


def build_marts(
    warehouse: Warehouse,
    mart_names: Iterable[str] = MARTS,
    settings: BuildSettings = BuildSettings(),
) -> dict[str, MaterializedRows]:
    """Build the marts and their upstream dependencies, running independent marts concurrently.

    Returns the rows written to each mart: new articles if it is incremental, otherwise all rows.
    """
    return run_steps(warehouse.spark, plan_mart_steps(warehouse, mart_names, settings))


def plan_mart_steps(
    warehouse: Warehouse, mart_names: Iterable[str], settings: BuildSettings
) -> dict[str, Step]:
    """Return the build steps for the marts and their upstream marts, in dependency order."""
    steps = {}
    for name in mart_names:
        upstream = [source for source in MARTS[name].reads if source in MARTS]
        steps |= plan_mart_steps(warehouse, upstream, settings)
        steps[name] = Step(
            partial(build_mart, warehouse, name, settings), after=upstream
        )
    return steps


def build_mart(
    warehouse: Warehouse, name: str, settings: BuildSettings = BuildSettings()
) -> MaterializedRows:
    """Build one mart from the currently stored raw tables and upstream marts."""
    mart = MARTS[name]
    if mart.enrich is not None:
        return _build_incremental_mart(warehouse, name, settings)
    input_dfs = [
        _prepare_input(source, warehouse.read(_resolve_table_name(source)), settings)
        for source in mart.reads
    ]
    options = {setting: getattr(settings, setting) for setting in mart.uses}
    return warehouse.replace(name, mart.query(*input_dfs, **options))


def read_mart(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a stored table as of its last build.

    If the analysis start moves later, article marts retain the earlier scored articles in case it
    moves back. Those articles are filtered out here so that all marts cover the same period.
    """
    start = warehouse.last_note(name).get("start") if name in ARTICLE_MARTS else None
    df = warehouse.read(name)
    return (
        df.filter(is_in_date_range("published_at", date.fromisoformat(start)))
        if start
        else df
    )


def register_tables(warehouse: Warehouse, start: date = ANALYSIS_START) -> None:
    """Register the raw tables, `stg_` views and built marts as temp views for `spark.sql`."""
    staging.publish_views(warehouse.read, start)
    for name in filter(warehouse.exists, [*RAW_TABLES, *MARTS]):
        read_mart(warehouse, name).createOrReplaceTempView(name)


def _build_incremental_mart(
    warehouse: Warehouse, name: str, settings: BuildSettings
) -> MaterializedRows:
    """Append new articles and checkpoint the source version so the next run reads only newer rows."""
    mart = MARTS[name]
    (source,) = mart.reads
    table_name = _resolve_table_name(source)
    checkpoint = {
        "start": str(settings.start),
        "source_version": warehouse.version(table_name),
    }
    if table_name in RAW_TABLES and settings.loaded_before is not None:
        checkpoint["loaded_before"] = str(settings.loaded_before)

    last_checkpoint = warehouse.last_note(name)
    source_df = full_df = warehouse.read(table_name)
    if last_checkpoint.get("start") == checkpoint["start"]:
        source_df = warehouse.read_since(table_name, last_checkpoint["source_version"])
        if "loaded_before" in last_checkpoint:
            previously_excluded = F.col("loaded_at") >= date.fromisoformat(
                last_checkpoint["loaded_before"]
            )
            source_df = source_df.union(full_df.filter(previously_excluded))

    def score_new_articles(new_df: DataFrame) -> DataFrame:
        scored_df = mart.enrich(new_df, settings.scorer)
        return (
            require_same_model(warehouse.read(name), scored_df)
            if warehouse.exists(name)
            else scored_df
        )

    candidates_df = mart.query(_prepare_input(source, source_df, settings))
    return enrich_new(
        warehouse, name, candidates_df, news.ARTICLE_KEY, score_new_articles, checkpoint
    )


def _resolve_table_name(source: str) -> str:
    return staging.VIEWS[source].table.name if source in staging.VIEWS else source


def _prepare_input(source: str, df: DataFrame, settings: BuildSettings) -> DataFrame:
    """Apply the load cutoff, start date filter and staging logic that are relevant to the source."""
    if _resolve_table_name(source) in RAW_TABLES and settings.loaded_before is not None:
        df = df.filter(F.col("loaded_at") < settings.loaded_before)
    if source in ARTICLE_MARTS:
        return df.filter(is_in_date_range("published_at", settings.start))
    return (
        staging.VIEWS[source].clean(df, settings.start)
        if source in staging.VIEWS
        else df
    )
