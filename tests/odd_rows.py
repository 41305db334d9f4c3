"""Small synthetic raw tables with edge cases: nulls, ties, zeros, reloaded rows and hot keys."""

import json
import random
from datetime import date, datetime, timedelta

from labor_signals import presets

_FRAGMENTS = (
    "Tech layoffs|AI|air|job  cuts|JOB CUTS|fintech layoffs|tripod|IPO|pre-ipo|OpenAI|SpaceX|"
    "valuation|bubble|debut|replace|hiring|new jobs|lawmakers|artificial intelligence|workers|"
    'unemployment|CAFÉ|рынок|📉|the|2024|\n|"'
).split("|")
_INVALID_STRINGS = (
    "",
    " ",
    "-",
    "n/a",
    "1,204",
    "NaN",
    "1e400",
    "2026-02-30",
    "2024-01-05",
)
_INVALID_VALUES = (
    *_INVALID_STRINGS,
    None,
    True,
    0,
    -1,
    10**30,
    [],
    [None],
    {},
    {"a": 1},
)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows keyed by table name, for use with `write_data_dir`."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_date(step: int = 9) -> date | None:
        offset = rng.randrange(0, 1100, step)
        return None if rng.random() < 0.03 else date(2018, 12, 1) + timedelta(offset)

    def random_value() -> float | None:
        return choice(
            [None, 0.0, 4.0, -1.5, 2500.0, *(rng.uniform(1, 9) for _ in range(8))]
        )

    def simulate_loads(rows: list[dict]) -> list[dict]:
        """Assign each row a unique load time, then add duplicates, including one hot key."""
        hours = rng.sample(range(30_000), len(rows))
        rows = [
            {**row, "loaded_at": datetime(2023, 1, 1) + timedelta(hours=hour)}
            for row, hour in zip(rows, hours)
        ]
        return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)

    def make_headline_row() -> dict:
        text = " ".join(rng.choices(_FRAGMENTS, k=rng.randrange(6)))
        published = datetime(2019, 12, 25) + timedelta(hours=rng.randrange(0, 9000, 12))
        return {
            "article_id": f"a{rng.randrange(700)}",
            "source_name": choice(
                [None, "", "Hacker News", "hacker news", *["Wire"] * 6]
            ),
            "published_at": choice([None, *[published] * 30]),
            "full_text": choice([None, *[text] * 30]),
        }

    def make_layoff_row() -> dict:
        return {
            "layoff_id": f"e{rng.randrange(100)}",
            "company": choice([None, "", "Acme", "acme ", "Bolt"]),
            "industry": choice([None, "", *"abcdefghijklÉZ"]),
            "stage": choice([None, "Seed", "seed"]),
            "laid_off_count": choice([None, 0, 100, 100, 250]),
            "laid_off_date": random_date(),
        }

    def make_period_row(series_ids: list[str | None]) -> dict:
        months = [f"M{month:02d}" for month in range(14)]
        return {
            "series_id": choice(series_ids),
            "year": choice([None, 2019, 2020, 2020, 2021, 2021]),
            "period": choice([None, "Q04", "m01", *months]),
            "value": random_value(),
        }

    def make_dated_row(series_ids: list[str]) -> dict:
        series_id = choice(series_ids)
        return {
            "series_id": series_id,
            "observation_date": random_date(),
            "value": 0.1 if series_id == "FLAT" else random_value(),
        }

    def make_price_row() -> dict:
        ticker = choice(["QQQ", "qqq", "^GSPC", "MSFT", "GOOGL"])
        return {
            "ticker": ticker,
            "observation_date": random_date(),
            "close_val": random_value(),
        }

    def make_outcome_row() -> dict:
        questions = [
            "OpenAI layoffs cause a RECESSION?",
            "AI jobs up?",
            "SpaceX IPO?",
            "Unemployment?",
        ]
        return {
            "market_id": f"m{rng.randrange(6)}",
            "question": choice([None, "Rain?", *questions]),
            "outcome": choice([None, "Yes", "YES", "Yes ", "No", "É"]),
            "probability": choice([None, 0.145, 0.5, 0.5, 0.9]),
            "volume": choice([None, None, 10.0]),
            "snapshot_date": random_date(step=45) or date(2022, 6, 1),
        }

    def make_request_row(request_id: int) -> dict:
        return {
            "request_id": request_id,
            "query_text": choice(
                [None, "", "?!", "zzz", "AI ai layoffs", "café  IPO", "the рынок"]
            ),
            "categories": choice(
                [None, [], [None], ["Layoff"], ["layoff", None, "neutral"]]
            ),
            "source_pick": choice([None, "all", "press", "forum", "Forum"]),
            "date_from": choice([None, None, date(2020, 3, 1)]),
            "date_to": choice([None, None, date(2020, 2, 1), date(2020, 6, 30)]),
        }

    turnover_ids = [None, *presets.TURNOVER_NAMES, *presets.INDUSTRY_LAYOFFS.values()]
    economic_ids = [
        "UNRATE",
        "unrate",
        "PAYEMS",
        "FEDFUNDS",
        "CPIAUCSL",
        "CPILFESL",
        "ICSA",
        "FLAT",
    ]
    sector_ids = ["US_TOTAL", "SOFTWARE", "SOFTWARE QA", "GAME SOFTWARE"]
    return {
        "raw_news_headlines": simulate_loads([make_headline_row() for _ in range(900)]),
        "raw_layoffs": simulate_loads([make_layoff_row() for _ in range(150)]),
        "raw_bls_jolts": simulate_loads(
            [make_period_row(turnover_ids) for _ in range(500)]
        ),
        "raw_bls_cps": simulate_loads(
            [make_period_row(["LNS14000036", "OTHER"]) for _ in range(100)]
        ),
        "raw_fred_series": simulate_loads(
            [make_dated_row(economic_ids) for _ in range(500)]
        ),
        "raw_stock_prices": simulate_loads([make_price_row() for _ in range(500)]),
        "raw_job_postings": simulate_loads(
            [make_dated_row(sector_ids) for _ in range(200)]
        ),
        "raw_prediction_markets": simulate_loads(
            [make_outcome_row() for _ in range(400)]
        ),
        "search_requests": [make_request_row(request_id) for request_id in range(80)],
    }


def corrupt_payloads(payloads: list[dict]) -> list[dict]:
    """Return corrupted payloads: drop JSON fields, inject invalid values and truncate CSV."""

    def corrupt_value(value, rng: random.Random):
        if rng.random() < (0.01 if isinstance(value, dict | list) else 0.04):
            return rng.choice(_INVALID_VALUES)
        if isinstance(value, dict):
            retained_keys = [key for key in value if rng.random() > 0.01]
            return {key: corrupt_value(value[key], rng) for key in retained_keys}
        return (
            [corrupt_value(item, rng) for item in value]
            if isinstance(value, list)
            else value
        )

    def corrupt_body(body: str | None, rng: random.Random) -> str | None:
        try:
            return json.dumps(corrupt_value(json.loads(body), rng))
        except (TypeError, ValueError):
            return body and body[: rng.randint(len(body) // 2, len(body))]

    return [
        {
            **row,
            "payload": corrupt_body(row["payload"], random.Random(row["payload_id"])),
        }
        for row in payloads
    ]
