"""Mart queries over a data directory. Each writes its mart and returns the stored table.

If the caller passes a `warehouse`, the upstream marts in it are refreshed too. Otherwise a new
scratch warehouse is used, and most upstream marts are computed on the fly instead.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labor_signals.marts import news, prompts, staging
from labor_signals.marts.build import (
    ARTICLE_MARTS,
    BuildSettings,
    build_marts,
    read_mart,
)
from labor_signals.marts.inputs import Inputs, open_inputs
from labor_signals.marts.theme_phrases import (
    LISTING_PHRASES_TABLE,
    THEME_PHRASES_TABLE,
    extract_theme_phrases,
)
from labor_signals.marts.themes import extract_listing_phrases
from labor_signals.operators.incremental import enrich_new
from labor_signals.sources.tables import HEADLINES, RAW_TABLES, read_table
from labor_signals.storage.warehouse import Warehouse


def publish_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eight cleaned `stg_` views and return their row counts and date ranges."""
    staging.publish_views(lambda name: read_table(spark, data_dir, RAW_TABLES[name]))
    return staging.describe_views(spark)


def news_classified(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify each article and flag whether it cites AI as a cause of job loss."""
    return _publish(spark, data_dir, warehouse, "news_classified")


def news_embeddings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute an embedding for each classified article, for semantic search."""
    return _publish(spark, data_dir, warehouse, "news_embeddings")


def news_ipo_classified(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Label each listing and valuation headline with a company, a sentiment and a funding flag.

    When built standalone, the mart reads the raw headlines to avoid scoring unrelated articles.
    """
    warehouse = warehouse or Warehouse.scratch(spark, data_dir)
    listings_df = Inputs(warehouse.read).listing_articles()
    enrich_new(
        warehouse,
        "news_ipo_classified",
        listings_df,
        news.ARTICLE_KEY,
        news.classify_listings,
    )
    return warehouse.read("news_ipo_classified")


def layoffs_clean(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the layoff events in the analysis period, with null measures filled with zero."""
    return _publish(spark, data_dir, warehouse, "layoffs_clean")


def stock_monthly_performance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the first close, last close and return per ticker and month."""
    return _publish(spark, data_dir, warehouse, "stock_monthly_performance")


def macro_monthly(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the monthly panel of unemployment, inflation, the policy rate, postings and returns."""
    return _publish(spark, data_dir, warehouse, "macro_monthly", Inputs.macro)


def monthly_news_fear_index(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the monthly share of fearful and of AI-causal headlines, for press and forum."""
    return _publish(spark, data_dir, warehouse, "monthly_news_fear_index")


def monthly_prediction_market_sentiment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate prediction market odds by month and topic, using each market's primary outcome."""
    return _publish(spark, data_dir, warehouse, "monthly_prediction_market_sentiment")


def monthly_sentiment_themes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarise each month's dominant news themes, with headline counts."""
    return _publish(
        spark, data_dir, warehouse, "monthly_sentiment_themes", Inputs.themes
    )


def monthly_theme_phrases(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract each month's top theme phrases, labelled displacement, opportunity or unrelated."""
    if warehouse is None:
        warehouse = Warehouse.scratch(spark)
        classified_df = open_inputs(spark, data_dir).classified()
    else:
        build_marts(warehouse, ["news_classified"])
        classified_df = read_mart(warehouse, "news_classified")
    return warehouse.replace(
        THEME_PHRASES_TABLE, extract_theme_phrases(classified_df)
    ).read()


def monthly_ipo_sentiment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarise each month's listing and valuation news, with headline counts."""
    return _publish(
        spark, data_dir, warehouse, "monthly_ipo_sentiment", Inputs.listing_sentiment
    )


def monthly_listing_phrases(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract the top phrases of each month's listing and valuation news, with their sentiment."""
    warehouse = warehouse or Warehouse.scratch(spark, data_dir)
    build_marts(warehouse, ["news_ipo_classified"])
    phrases_df = extract_listing_phrases(read_mart(warehouse, "news_ipo_classified"))
    return warehouse.replace(LISTING_PHRASES_TABLE, phrases_df).read()


def monthly_digest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report monthly labour metrics and news counts, and whether they support the news's fear."""
    return _publish(
        spark, data_dir, warehouse, "monthly_digest", Inputs.economic_digest
    )


def monthly_phrase_digest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the monthly digest, using phrases for the news themes in its narrative."""
    warehouse = warehouse or Warehouse.scratch(spark, data_dir)
    build_marts(warehouse, ["monthly_digest"], BuildSettings(phrases=True))
    return read_mart(warehouse, "monthly_digest")


def monthly_integrated_digest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join labour data, layoffs, stocks, listing news and market odds into one row per month."""
    return _publish(
        spark,
        data_dir,
        warehouse,
        "monthly_integrated_digest",
        Inputs.integrated_digest,
    )


def render_digest_prompts(
    spark: SparkSession, data_dir: str, template: str = prompts.SUMMARY_LINE
) -> DataFrame:
    """Render one model prompt per month. Template placeholders are integrated digest columns."""
    metrics_df = open_inputs(spark, data_dir).integrated_figures()
    return metrics_df.select("month", prompts.render_prompt(template).alias("prompt"))


def incremental_enrichment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three article marts incrementally, one run per load year, and report row counts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_years = (
        warehouse.read(HEADLINES.name).select(F.year("loaded_at")).distinct().collect()
    )
    run_stats = []
    for (year,) in sorted(load_years):
        added_by_mart = build_marts(
            warehouse, ARTICLE_MARTS, BuildSettings(loaded_before=date(year + 1, 1, 1))
        )
        for mart, scored in added_by_mart.items():
            run_stats.append((year, mart, scored.count, warehouse.read(mart).count()))
    schema = "run_year int, mart string, rows_scored bigint, row_count bigint"
    return spark.createDataFrame(run_stats, schema)


def sync_mart_columns(
    spark: SparkSession, data_dir: str, changed_on: date = date(2025, 1, 1)
) -> DataFrame:
    """Return an article mart after `ai_causal_flag` replaces `source_name` on `changed_on`.

    Articles loaded before the schema change are not backfilled, so their new flag is null.
    """
    warehouse = Warehouse.scratch(spark)
    headlines_df = open_inputs(spark, data_dir).headlines()

    def run_enrichment(loaded_df: DataFrame, *columns: str) -> None:
        def classify_new(new_df: DataFrame) -> DataFrame:
            return news.classify(new_df).select("article_id", *columns)

        enrich_new(
            warehouse,
            "news_classified",
            news.get_first_versions(loaded_df),
            news.ARTICLE_KEY,
            classify_new,
        )

    run_enrichment(
        headlines_df.filter(F.col("loaded_at") < changed_on),
        "source_name",
        "published_at",
        "category",
    )
    run_enrichment(headlines_df, "published_at", "category", "ai_causal_flag")
    return warehouse.read("news_classified")


def _publish(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    mart: str,
    compute_from_inputs: Callable[[Inputs], DataFrame] | None = None,
) -> DataFrame:
    if warehouse is None and compute_from_inputs is not None:
        mart_df = compute_from_inputs(open_inputs(spark, data_dir))
        return Warehouse.scratch(spark).replace(mart, mart_df).read()
    warehouse = warehouse or Warehouse.scratch(spark, data_dir)
    build_marts(warehouse, [mart])
    return warehouse.read(mart)
