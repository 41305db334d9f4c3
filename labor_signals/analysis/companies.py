"""Company-level news analysis: coverage of layoff events and comparison with proxy stocks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.functions.dates import truncate_to_month
from labor_signals.functions.text import distinct_words, map_display_name
from labor_signals.marts.news import is_fearful
from labor_signals.operators.dedup import deduplicate_by_load_time
from labor_signals.operators.joins import join_lookup
from labor_signals.presets import LISTING_MARKETS, WATCHLIST
from labor_signals.storage.folders import materialize

_COUNT_COLUMNS = ("article_count", "fear_count", "ai_causal_count")
_EVENT_COLUMNS = ("layoff_id", "company", "laid_off_date", "laid_off_count")


def compute_layoff_event_coverage(
    staged_layoffs: DataFrame,
    classified_news: DataFrame,
    stop_words: Sequence[str],
    window_days: int,
) -> DataFrame:
    """Count the articles that mention the company within `window_days` of each layoff event.

    An article must contain every word of the company name except `stop_words`. Events are never
    joined directly to articles, because a heavily covered company has many of both. Instead,
    articles are pre-aggregated by name and day, then summed over the window around each distinct
    name and event date.
    """
    stop_words_col = F.lit([word.lower() for word in stop_words]).cast("array<string>")
    name_tokens = F.sort_array(
        F.array_except(distinct_words("company"), stop_words_col)
    ).alias("name")
    events = deduplicate_by_load_time(staged_layoffs, ["layoff_id"]).select(
        *_EVENT_COLUMNS, name_tokens
    )
    events = materialize(events, "events").read()
    daily_mentions = _count_daily_mentions(
        classified_news, events.select("name").distinct()
    )

    window_dates = F.sequence(
        F.date_sub("laid_off_date", window_days),
        F.date_add("laid_off_date", window_days),
    )
    event_keys = ["name", "laid_off_date"]
    coverage = (
        events.select(event_keys)
        .distinct()
        .withColumn("day", F.explode(window_dates))
        .join(daily_mentions, ["name", "day"])
        .groupBy(event_keys)
        .agg(
            *(F.sum(column).alias(column) for column in _COUNT_COLUMNS),
            F.min("first").alias("first"),
        )
    )
    joined = events.join(coverage, event_keys, "left").fillna(0, _COUNT_COLUMNS)
    return joined.select(
        *_EVENT_COLUMNS,
        *_COUNT_COLUMNS,
        F.col("first.article_id").alias("first_article_id"),
    )


def build_proxy_panel(
    ipo_news: DataFrame,
    stock_performance: DataFrame,
    odds: DataFrame,
    proxy_tickers: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return IPO news counts, stock returns and IPO odds per private company, proxy ticker and month.

    A month is included if it has news or a return. Excess return is relative to the S&P 500.
    """
    pairs = sorted(
        {
            (company, ticker)
            for company in proxy_tickers
            for ticker in proxy_tickers[company]
        }
    )
    count_aggs = {
        "headline_count": F.count("*"),
        "optimism_count": F.count_if(F.col("category") == "ipo_optimism"),
        "pessimism_count": F.count_if(F.col("category") == "ipo_pessimism"),
    }
    news_counts = (
        ipo_news.groupBy(
            "target_company", truncate_to_month("published_at").alias("month")
        )
        .agg(*(agg.alias(name) for name, agg in count_aggs.items()))
        .withColumn("ticker", _explode_mapped_values("target_company", pairs))
    )
    proxy_returns = stock_performance.filter(
        F.col("ticker").isin([ticker for _, ticker in pairs])
    ).select(
        _explode_mapped_values("ticker", [pair[::-1] for pair in pairs]).alias(
            "target_company"
        ),
        "ticker",
        "month",
        F.col("monthly_return_pct").alias("proxy_return_pct"),
    )
    market_returns = stock_performance.filter(F.col("ticker") == WATCHLIST["sp500"])
    join_keys = ["target_company", "ticker", "month"]
    return (
        news_counts.join(proxy_returns, join_keys, "full")
        .fillna(0, list(count_aggs))
        .join(market_returns.select("month", "monthly_return_pct"), "month", "left")
        .withColumn(
            "market_category", map_display_name("target_company", LISTING_MARKETS)
        )
        .join(odds, ["month", "market_category"], "left")
        .selectExpr(
            *join_keys,
            *count_aggs,
            "proxy_return_pct",
            "proxy_return_pct - monthly_return_pct as excess_return_pct",
            "avg_probability as ipo_probability",
        )
    )


def _count_daily_mentions(
    classified_news: DataFrame, company_names: DataFrame
) -> DataFrame:
    """Count the articles containing every word of a company name, per `name` and `day`.

    `first` identifies the earliest matching article. Each name's join key is its rarest word,
    the one shared with the fewest other names.
    """
    name_tokens = company_names.withColumn("word", F.explode("name"))
    rarest_word = F.min_by("word", F.struct("count", -F.length("word"), "word")).alias(
        "word"
    )
    lookup = (
        name_tokens.join(name_tokens.groupBy("word").count(), "word")
        .groupBy("name")
        .agg(rarest_word)
    )
    tokenized = classified_news.withColumn("words", distinct_words("full_text")).drop(
        "full_text"
    )
    candidates = join_lookup(
        tokenized.withColumn("word", F.explode("words")),
        materialize(lookup, "company-names"),
        "word",
        spread_by="article_id",
    )
    mentions = candidates.filter(F.array_size(F.array_except("name", "words")) == 0)
    return mentions.groupBy("name", F.to_date("published_at").alias("day")).agg(
        F.count("*").alias("article_count"),
        F.count_if(is_fearful()).alias("fear_count"),
        F.count_if("ai_causal_flag").alias("ai_causal_count"),
        F.min(F.struct("published_at", "article_id")).alias("first"),
    )


def _explode_mapped_values(column: str, pairs: Sequence[tuple[str, str]]) -> Column:
    """Emit one row with the value of each (key, value) pair whose key matches `column`."""
    matches = F.array(*(F.when(F.col(column) == key, value) for key, value in pairs))
    return F.explode(F.array_compact(matches.cast("array<string>")))
