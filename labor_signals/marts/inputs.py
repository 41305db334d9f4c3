"""Analysis inputs, either read from stored warehouse marts or computed on demand from raw tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from labor_signals.marts import (
    digests,
    economy,
    layoffs,
    markets,
    news,
    staging,
    themes,
)
from labor_signals.marts.build import read_mart
from labor_signals.operators.reshape import join_to_spine
from labor_signals.presets import ANALYSIS_START
from labor_signals.sources.tables import FRED, RAW_TABLES, Table, read_table
from labor_signals.storage.warehouse import Warehouse

# Path to a directory of raw tables, or a warehouse whose marts have been built.
Source = str | Warehouse


def open_inputs(spark: SparkSession, source: Source) -> "Inputs":
    """Return an accessor for the source's views and marts."""
    if isinstance(source, Warehouse):
        return StoredInputs(partial(read_mart, source))
    return Inputs(lambda name: read_table(spark, source, RAW_TABLES[name]))


class Inputs:
    """Views and marts computed lazily from raw tables using keyword rules. No mart is persisted."""

    def __init__(self, reader: Callable[[str], DataFrame]):
        self._read = reader

    def raw(self, table: Table) -> DataFrame:
        """Read a raw table."""
        return self._read(table.name)

    def view(self, name: str) -> DataFrame:
        """Return the named `stg_` view."""
        view = staging.VIEWS[name]
        return view.clean(self.raw(view.table), ANALYSIS_START)

    def headlines(self) -> DataFrame:
        """Return every loaded version of the articles in the analysis period."""
        return self.view("stg_news_headlines")

    def articles(self) -> DataFrame:
        """Return the deduplicated articles in the analysis period."""
        return news.get_first_versions(self.headlines())

    def classified(self) -> DataFrame:
        """Return the `news_classified` mart."""
        return news.classify(self.articles())

    def listing_articles(self) -> DataFrame:
        """Return the IPO articles without shuffling the text of other articles."""
        return news.listing_articles(
            news.filter_first_versions(self.headlines(), news.is_listing_news())
        )

    def listings(self) -> DataFrame:
        """Return the `news_ipo_classified` mart."""
        return news.classify_listings(self.listing_articles())

    def fear_signals(self) -> DataFrame:
        """Return each article's month, source and fear index flags."""
        return news.keyword_fear_signals(self.headlines())

    def fear_index(self) -> DataFrame:
        """Return the `monthly_news_fear_index` mart."""
        return news.count_fear_headlines(
            self.fear_signals(), ["month", news.source_group()]
        )

    def overall_fear(self) -> DataFrame:
        """Return the monthly fear index aggregated across all sources."""
        return news.count_fear_headlines(self.fear_signals(), ["month"])

    def themes(self) -> DataFrame:
        """Return the `monthly_sentiment_themes` mart."""
        return themes.sentiment_themes(self.classified())

    def fear_and_themes(self) -> DataFrame:
        """Return each month's overall fear index with its theme summary."""
        return themes.themes_with_fear(self.classified())

    def listing_sentiment(self) -> DataFrame:
        """Return the `monthly_ipo_sentiment` mart."""
        return themes.listing_sentiment(self.listings())

    def events(self) -> DataFrame:
        """Return the `layoffs_clean` mart."""
        return layoffs.clean_events(self.view("stg_layoffs"))

    def performance(self) -> DataFrame:
        """Return the `stock_monthly_performance` mart."""
        return markets.monthly_performance(self.view("stg_stock_prices"))

    def odds(self) -> DataFrame:
        """Return the `monthly_prediction_market_sentiment` mart."""
        return markets.monthly_odds(self.view("stg_prediction_markets"))

    def macro(self, jobs: bool = True, stocks: bool = True) -> DataFrame:
        """Return the `macro_monthly` mart.

        `jobs=False` may omit the youth unemployment and job postings columns, and `stocks=False`
        the stock index columns. The corresponding source tables are then not read.
        """
        monthly_dfs = []
        if jobs:
            monthly_dfs.append(economy.youth_unemployment(self.view("stg_bls_cps")))
            monthly_dfs.append(economy.postings_indexes(self.view("stg_job_postings")))
        if stocks:
            monthly_dfs.append(economy.stock_indexes(self.performance()))
        panel_df = join_to_spine(economy.macro_spine(self.raw(FRED)), monthly_dfs)
        return panel_df.select(
            [name for name in economy.MACRO_COLUMNS if name in panel_df.columns]
        )

    def labour(self) -> DataFrame:
        """Return unemployment and payrolls for each reporting month."""
        return economy.labour_spine(self.view("stg_fred_series"))

    def layoff_panel(self) -> DataFrame:
        """Return the labour and layoff columns of `monthly_integrated_digest`."""
        return digests.fill_missing_counts(
            digests.layoff_figures(*self._official(), self.events())
        )

    def economic_figures(self) -> DataFrame:
        """Return the input metrics for `monthly_digest`."""
        return digests.economic_figures(*self._official(), self.themes())

    def integrated_figures(self) -> DataFrame:
        """Return the input metrics for `monthly_integrated_digest`, before nulls are filled with 0."""
        mart_dfs = (
            self.events(),
            self.performance(),
            self.listing_sentiment(),
            self.odds(),
        )
        return digests.integrated_figures(*self._official(), *mart_dfs)

    def economic_digest(self) -> DataFrame:
        """Return the `monthly_digest` mart."""
        return digests.economic_digest(self.economic_figures())

    def integrated_digest(self) -> DataFrame:
        """Return the `monthly_integrated_digest` mart."""
        return digests.integrated_digest(self.integrated_figures())

    def _official(self) -> tuple[DataFrame, DataFrame]:
        return self.view("stg_fred_series"), self.view("stg_bls_jolts")


class StoredInputs(Inputs):
    """Inputs read from stored marts, so results reflect the models used to build them."""

    def articles(self) -> DataFrame:
        return self.classified().drop("category", "ai_causal_flag")

    def classified(self) -> DataFrame:
        return self._read("news_classified")

    def listings(self) -> DataFrame:
        return self._read("news_ipo_classified")

    def fear_signals(self) -> DataFrame:
        return news.fear_signals(self.classified())

    def fear_index(self) -> DataFrame:
        return self._read("monthly_news_fear_index")

    def overall_fear(self) -> DataFrame:
        return news.roll_up_fear_counts(self.fear_index(), ["month"])

    def themes(self) -> DataFrame:
        return self._read("monthly_sentiment_themes")

    def fear_and_themes(self) -> DataFrame:
        return join_to_spine(
            self.overall_fear(), [self.themes().select("month", "theme_summary")]
        )

    def listing_sentiment(self) -> DataFrame:
        return self._read("monthly_ipo_sentiment")

    def events(self) -> DataFrame:
        return self._read("layoffs_clean")

    def performance(self) -> DataFrame:
        return self._read("stock_monthly_performance")

    def odds(self) -> DataFrame:
        return self._read("monthly_prediction_market_sentiment")

    def macro(self, jobs: bool = True, stocks: bool = True) -> DataFrame:
        return self._read("macro_monthly")

    def layoff_panel(self) -> DataFrame:
        return self.integrated_digest()

    def economic_digest(self) -> DataFrame:
        return self._read("monthly_digest")

    def integrated_digest(self) -> DataFrame:
        return self._read("monthly_integrated_digest")
