"""DuckDB SQL for the expected output of streams with no batch equivalent, used by the tests."""

from labor_signals.marts import expected_sql as marts
from labor_signals.search.expected_sql import WORD_ENTRIES

LATEST_MARKET_ODDS = f"""
SELECT market_id, market_category, snapshot_date, outcome, probability, volume
FROM ({marts.PRIMARY_OUTCOMES})
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY market_id)"""

INDEXED_WORDS = f"""
SELECT word, count(*) AS article_count, sum(occurrences)::BIGINT AS occurrences,
       max(published_at) AS last_published_at
FROM ({WORD_ENTRIES}) JOIN ({marts.ARTICLES}) USING (article_id) GROUP BY word"""
