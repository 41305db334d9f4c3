"""Default settings for the analysis: date range and tracked series, tickers and keywords."""

from datetime import date

# The analysis period. Jobs that need a run date default to its last day.
ANALYSIS_START = date(2020, 1, 1)
ANALYSIS_END = date(2026, 6, 30)

# Economic series.
UNEMPLOYMENT_RATE = "UNRATE"
NONFARM_PAYROLL = "PAYEMS"
INFORMATION_EMPLOYMENT = "USINFO"
POLICY_RATE = "FEDFUNDS"
CONSUMER_PRICES = "CPIAUCSL"
CORE_CONSUMER_PRICES = "CPILFESL"
JOBLESS_CLAIMS = "ICSA"
YOUTH_UNEMPLOYMENT = "LNS14000036"

# JOLTS turnover series. The industries are subsets of the total and must not be added to it.
TOTAL_LAYOFFS = "JTS000000000000000LDL"
INDUSTRY_LAYOFFS = {
    "information_k": "JTS510000000000000LDL",
    "professional_business_k": "JTS540099000000000LDL",
    "education_health_k": "JTS600000000000000LDL",
}
TURNOVER_NAMES = {
    "JTS000000000000000JOL": "Job openings",
    "JTS000000000000000HIL": "Hires",
    "JTS000000000000000QUL": "Quits",
    TOTAL_LAYOFFS: "Layoffs & discharges",
}

# Job postings indexes: the national series ID and the ID prefix for software sectors.
ALL_POSTINGS = "US_TOTAL"
SOFTWARE_POSTINGS_PREFIX = "SOFTWARE"

# Tracked tickers by column name: the broad market, the tech index, and companies exposed to AI.
WATCHLIST = {
    "sp500": "^GSPC",
    "qqq": "QQQ",
    "msft": "MSFT",
    "googl": "GOOGL",
    "amzn": "AMZN",
    "meta": "META",
    "nvda": "NVDA",
    "tsla": "TSLA",
}

# News sources.
FORUM_SOURCE = "Hacker News"
FORUM_THREAD_PREFIX = "https://forum.example/item?id="
ARCHIVE_FALLBACK_SOURCE = "gdelt"

# Lookback windows of a scheduled refresh, in days before the run date: news search, then archives.
FRESH_NEWS_DAYS = 30
NEWS_HISTORY_DAYS = 7

# Headline categories that count toward the fear index, and the minimum sample size for a reliable
# monthly share.
FEAR_CATEGORIES = ("layoff", "ai_fear")
MIN_MONTHLY_HEADLINES = 20

# IPO news: filter keywords and tracked companies in priority order.
LISTING_KEYWORDS = ("openai", "anthropic", "spacex", "ipo")
WATCHED_COMPANIES = {
    "OpenAI": ("openai",),
    "Anthropic": ("anthropic",),
    "SpaceX": ("spacex",),
}
OTHER_COMPANY = "Tech Sector"

# Public proxy tickers for each private company, and the prediction market category for its IPO.
PROXY_TICKERS = {
    "OpenAI": ("MSFT",),
    "Anthropic": ("GOOGL", "AMZN"),
    "SpaceX": ("TSLA",),
    OTHER_COMPANY: ("QQQ",),
}
LISTING_MARKETS = {
    "OpenAI": "openai_ipo",
    "Anthropic": "anthropic_ipo",
    "SpaceX": "spacex_ipo",
}

# Company name stop words that headlines omit, and the news coverage window around a layoff in days.
GENERIC_NAME_WORDS = ("inc", "labs", "systems", "söhne")
COVERAGE_DAYS = 14

# Prediction markets: question filter keywords and categories in priority order.
MARKET_KEYWORDS = (
    "unemployment",
    "recession",
    "layoffs",
    "artificial intelligence jobs",
    "ai jobs",
    "openai ipo",
    "anthropic ipo",
    "spacex ipo",
)
MARKET_CATEGORIES = {
    "recession": ("recession",),
    "unemployment": ("unemployment",),
    "layoffs": ("layoff",),
    "openai_ipo": ("openai",),
    "anthropic_ipo": ("anthropic",),
    "spacex_ipo": ("spacex",),
    "ai_jobs": ("ai job", "artificial intelligence job"),
}
OTHER_MARKET_CATEGORY = "other"

# Corpus topics. A text matches a topic if it contains a term from each of the topic's groups.
TOPICS = {
    "job_cuts": (("tech layoffs", "ai layoffs", "job displacement"),),
    "ai_and_work": (
        ("artificial intelligence",),
        ("layoffs", "jobs", "workers", "automation"),
    ),
    "listings": (("openai", "anthropic", "spacex"), ("ipo", "valuation")),
}

# Reference dates for the series: one for the business-cycle hypothesis, two for the AI hypothesis.
MILESTONES = {
    date(2022, 3, 16): "First Fed hike",
    date(2022, 11, 30): "ChatGPT",
    date(2023, 3, 14): "GPT-4",
}
