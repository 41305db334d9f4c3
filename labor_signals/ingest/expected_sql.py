"""DuckDB reference queries for the rows and reports that tests expect the loads to produce."""


def _json_elements_sql(feeds: str, path: str, condition: str = "true") -> str:
    """Return SQL that explodes the JSON array at `path` into element `e` and 1-based index `n`."""
    return f"""
    SELECT payload_id, feed, request_key, fetched_at,
           unnest(elements) AS e, generate_subscripts(elements, 1) AS n
    FROM (SELECT *, json_extract(body, '{path}[*]') AS elements FROM ({_BODIES})
          WHERE feed IN ({feeds}) AND {condition})"""


def _parse_number_sql(expr: str) -> str:
    return f"""CASE WHEN NOT contains({expr}, '_') AND isfinite(TRY_CAST({expr} AS DOUBLE))
    THEN TRY_CAST({expr} AS DOUBLE) END"""


def _parse_date_sql(expr: str) -> str:
    return rf"TRY_CAST(regexp_extract({expr}, '^\d\d\d\d-\d\d-\d\d$') AS DATE)"


def _strip_whitespace_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def _plain_decimal_sql(expr: str) -> str:
    return rf"regexp_replace({expr}::VARCHAR::DECIMAL(38, 20)::VARCHAR, '(\.\d+?)0*$', '\1')"


def _deduplicate_sql(key: str, order_by: str, query: str) -> str:
    return f"FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def _filter_valid_sql(query: str) -> str:
    return f"SELECT * EXCLUDE (reason) FROM ({query}) WHERE reason IS NULL"


_BODIES = """
SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM feed_payloads"""

_PERIOD_ELEMENTS = f"""
SELECT feed, e->>'seriesID' AS series_id,
       TRY_CAST(regexp_extract(o->>'year', '^[+-]?[0-9]+$') AS INT) AS year,
       o->>'period' AS period, o->>'periodName' AS period_name,
       {_parse_number_sql("(o->>'value')")} AS value,
       CASE WHEN feed = 'jolts' THEN coalesce(array_to_string(
           [t FOR t IN (o->>'$.footnotes[*].text') IF t <> ''], ', '), '') END AS footnotes,
       payload_id, n, m,
       CASE WHEN series_id IS NULL OR period IS NULL THEN 'missing_key'
            WHEN year IS NULL THEN 'bad_date'
            WHEN value IS NULL AND (o->>'value') IS DISTINCT FROM '-' THEN 'bad_value' END AS reason
FROM (SELECT *, unnest(e->'$.data[*]') AS o, generate_subscripts(e->'$.data[*]', 1) AS m
      FROM ({_json_elements_sql("'jolts', 'cps'", "$.Results.series",
                       "(body->>'status') = 'REQUEST_SUCCEEDED'")}))"""
_PERIOD_OBSERVATIONS = _filter_valid_sql(_PERIOD_ELEMENTS)

NEW_PERIOD_OBSERVATIONS = f"""
SELECT * EXCLUDE (payload_id, n, m)
FROM ({_deduplicate_sql("feed, series_id, year, period", "payload_id, n, m", _PERIOD_OBSERVATIONS)})
ANTI JOIN (SELECT 'jolts' AS feed, series_id, year, period FROM raw_bls_jolts
           UNION ALL SELECT 'cps', series_id, year, period FROM raw_bls_cps)
USING (feed, series_id, year, period)"""

_DATED_ELEMENTS = f"""
SELECT request_key AS series_id, {_parse_date_sql("e->>'date'")} AS observation_date,
       {_parse_number_sql("(e->>'value')")} AS value, payload_id, n,
       CASE WHEN observation_date IS NULL THEN 'bad_date' END AS reason
FROM ({_json_elements_sql("'fred'", "$.observations", "request_key IS NOT NULL")})"""
_DATED_OBSERVATIONS = _filter_valid_sql(_DATED_ELEMENTS)
_DEDUPED_DATED_OBSERVATIONS = _deduplicate_sql(
    "series_id, observation_date", "payload_id, n", _DATED_OBSERVATIONS
)

NEW_DATED_OBSERVATIONS = f"""
SELECT series_id, observation_date, value
FROM ({_DEDUPED_DATED_OBSERVATIONS}) ANTI JOIN raw_fred_series USING (series_id, observation_date)"""

_CLOSE_PAIRS = f"""
SELECT request_key AS ticker, epoch_ms(TRY_CAST(t AS BIGINT) * 1000)::DATE AS observation_date,
       {_parse_number_sql("c")} AS close_val, payload_id, m,
       CASE WHEN observation_date IS NULL THEN 'bad_date'
            WHEN close_val IS NULL THEN 'bad_value' END AS reason
FROM (SELECT *, unnest(e->>'$.timestamp[*]') AS t,
             unnest(e->>'$.indicators.quote[0].close[*]') AS c,
             generate_subscripts(e->>'$.timestamp[*]', 1) AS m
      FROM ({_json_elements_sql("'prices'", "$.chart.result", "request_key IS NOT NULL")}) WHERE n = 1)
WHERE m <= len(e->>'$.indicators.quote[0].close[*]')"""
_CLOSES = _filter_valid_sql(_CLOSE_PAIRS)
_DEDUPED_CLOSES = _deduplicate_sql("ticker, observation_date", "payload_id, m", _CLOSES)

NEW_CLOSES = f"""
SELECT ticker, observation_date, close_val
FROM ({_DEDUPED_CLOSES}) ANTI JOIN raw_stock_prices USING (ticker, observation_date)"""

_NEWS_ELEMENTS = f"""
SELECT md5(e->>'url') AS article_id, coalesce(e->>'$.source.name', '') AS source_name,
       e->>'author' AS author, coalesce(e->>'title', '') AS title,
       coalesce(e->>'description', '') AS description, e->>'url' AS url,
       TRY_CAST(t.clock AS TIMESTAMP) - to_minutes(coalesce(
           TRY_CAST(t.sign || t.hours AS INT) * 60 + TRY_CAST(t.sign || t.minutes AS INT), 0)
       ) AS published_at,
       trim(title || '. ' || description, '. ') AS full_text, feed, payload_id, n,
       CASE WHEN ifnull(url, '') = '' THEN 'missing_key'
            WHEN published_at IS NULL THEN 'bad_date' END AS reason
FROM (SELECT *, regexp_extract(e->>'publishedAt',
                               '^([0-9-]{{10}}(?:T[0-9:.]+)?)(?:Z|([+-])(..):?(..))?$',
                               ['clock', 'sign', 'hours', 'minutes']) AS t
      FROM ({_json_elements_sql("'news'", "$.articles", "(body->>'status') = 'ok'")}))"""
_NEWS_RECORDS = _filter_valid_sql(_NEWS_ELEMENTS)

_HISTORY_ELEMENTS = f"""
SELECT md5(url) AS article_id, source_name, author, {_strip_whitespace_sql("e->>'title'")} AS title,
       '' AS description, url, published_at, title AS full_text, feed, payload_id, n,
       CASE WHEN ifnull(url, '') = '' THEN 'missing_key'
            WHEN ifnull(title, '') = '' THEN 'missing_title'
            WHEN published_at IS NULL THEN 'bad_date' END AS reason
FROM (SELECT *, coalesce(e->>'domain', 'gdelt') AS source_name, '' AS author, e->>'url' AS url,
             try_strptime(e->>'seendate', '%Y%m%dT%H%M%SZ') AS published_at
      FROM ({_json_elements_sql("'archive'", "$.articles")})
      UNION ALL
      SELECT *, 'Hacker News', coalesce(e->>'author', ''),
             coalesce(nullif(e->>'url', ''), 'https://forum.example/item?id=' || (e->>'objectID')),
             epoch_ms(TRY_CAST(e->>'created_at_i' AS BIGINT) * 1000)
      FROM ({_json_elements_sql("'forum'", "$.hits")}))"""
_HISTORY_RECORDS = f"""
{_filter_valid_sql(_HISTORY_ELEMENTS)} AND published_at::DATE BETWEEN '2020-01-01' AND '2026-06-30'"""
_HISTORY_ORDER = "date_trunc('month', published_at), feed, payload_id, n"


def _new_headlines_sql(order_by: str, query: str) -> str:
    return f"""
    SELECT * EXCLUDE (feed, payload_id, n)
    FROM ({_deduplicate_sql("article_id", order_by, query)})
    ANTI JOIN raw_news_headlines USING (article_id)"""


NEW_FRESH_HEADLINES = _new_headlines_sql("payload_id, n", _NEWS_RECORDS)

NEW_HISTORY_HEADLINES = _new_headlines_sql(_HISTORY_ORDER, _HISTORY_RECORDS)

NEW_HEADLINES_BY_ARRIVAL = _new_headlines_sql(
    "payload_id, n", f"{_NEWS_RECORDS} UNION ALL {_HISTORY_RECORDS}"
)

_EARLY_RECORDS = f"""
FROM ({_HISTORY_RECORDS})
WHERE payload_id IN (SELECT payload_id FROM feed_payloads WHERE fetched_at < '2026-06-16')"""

HEADLINES_INSERTED_BY_TWO_BACKFILLS = f"""
SELECT article_id, run, source_name, url, published_at, full_text
FROM (SELECT 1 AS run, * FROM ({_new_headlines_sql(_HISTORY_ORDER, _EARLY_RECORDS)})
      UNION ALL SELECT 2, * FROM ({NEW_HISTORY_HEADLINES}))
QUALIFY run = min(run) OVER (PARTITION BY article_id)"""

_GAP_RECORDS = f"""
FROM (SELECT *, date_trunc('month', published_at) AS month FROM ({_HISTORY_RECORDS})
      UNION ALL SELECT *, NULL FROM ({_NEWS_RECORDS}))
WHERE published_at::DATE BETWEEN '2026-05-20' AND '2026-06-22'"""

NEW_GAP_HEADLINES = f"""
SELECT article_id, feed, source_name, published_at, full_text
FROM ({_deduplicate_sql("article_id", "month NULLS LAST, feed, payload_id, n", _GAP_RECORDS)})
ANTI JOIN raw_news_headlines USING (article_id)"""

_RECENT_RECORDS = f"""
SELECT *, NULL AS month FROM ({_NEWS_RECORDS})
WHERE published_at::DATE BETWEEN '2026-05-31' AND '2026-06-30'
UNION ALL
SELECT *, date_trunc('month', published_at) FROM ({_HISTORY_RECORDS})
WHERE published_at >= '2026-06-23'"""

NEW_RECENT_HEADLINES = f"""
SELECT article_id, feed, source_name, published_at, full_text
FROM ({_deduplicate_sql("article_id", "month NULLS FIRST, feed, payload_id, n", _RECENT_RECORDS)})
ANTI JOIN raw_news_headlines USING (article_id)"""

BACKFILL_PROGRESS = f"""
WITH valid AS ({_HISTORY_RECORDS}), added AS ({NEW_HISTORY_HEADLINES}),
months AS (
    SELECT m::DATE AS month,
           (SELECT count(DISTINCT article_id) FROM valid
            WHERE date_trunc('month', published_at) = m) AS unique_articles,
           (SELECT count(*) FROM added WHERE date_trunc('month', published_at) = m) AS inserted
    FROM generate_series(DATE '2020-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS t(m))
SELECT *, (sum(inserted) OVER (ORDER BY month))::BIGINT AS total_inserted FROM months"""

_GRID_CELLS = f"""
SELECT payload_id, r.n, c.e->>'name' AS heading,
       json_extract(r.e, '/cellValuesByColumnId/' || (c.e->>'id')) AS cell,
       c.e->'$.typeOptions.choices' AS choices,
       CASE c.e->>'type'
           WHEN 'select' THEN json_extract_string(choices, '/' || (cell->>'$') || '/name')
           WHEN 'multiSelect' THEN list_aggregate(
               [json_extract_string(choices, '/' || id || '/name') FOR id IN (cell->>'$[*]')],
               'string_agg', ', ')
           ELSE cell->>'$' END AS text
FROM ({_json_elements_sql("'layoffs'", "$.data.table.rows")}) AS r
JOIN ({_json_elements_sql("'layoffs'", "$.data.table.columns")}) AS c USING (payload_id)"""

_LAYOFF_RECORDS = f"""
SELECT md5(concat(company, '_', laid_off_date, '_', {_plain_decimal_sql("laid_off_count")}, '_',
                  {_plain_decimal_sql("percentage")})) AS layoff_id, *
FROM (SELECT cells['Company'] AS company, cells['Location HQ'] AS location_hq,
             cells['Industry'] AS industry,
             ({_parse_number_sql("cells['# Laid Off']")})::BIGINT AS laid_off_count,
             {_parse_number_sql("cells['%']")} AS percentage,
             {_parse_date_sql("left(cells['Date'], 10)")} AS laid_off_date, cells['Stage'] AS stage,
             {_parse_number_sql("cells['$ Raised (mm)']")} AS funds_raised_m, cells['Country'] AS country,
             cells['Source'] AS source_url, payload_id, n
      FROM (SELECT payload_id, n, map_from_entries(list((heading, text))) AS cells
            FROM (SELECT DISTINCT ON (payload_id, n, heading) * FROM ({_GRID_CELLS}))
            WHERE heading IS NOT NULL GROUP BY ALL))
WHERE company IS NOT NULL"""

NEW_LAYOFF_EVENTS = f"""
SELECT * EXCLUDE (payload_id, n)
FROM ({_deduplicate_sql("layoff_id", "payload_id, n", _LAYOFF_RECORDS)})
ANTI JOIN raw_layoffs USING (layoff_id)"""

_CSV_LINES = r"""
SELECT payload_id, feed, n, line,
       [CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') WHEN c NOT LIKE '"%' THEN c END
        FOR c IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS n
      FROM (SELECT DISTINCT payload_id, feed, regexp_split_to_array(payload, '\r?\n') AS lines
            FROM feed_payloads WHERE feed IN ('postings_total', 'postings_sector')))"""

_USABLE_CSV_HEADERS = f"""
SELECT payload_id,
       list_position([h = 'date' OR ends_with(h, '_date') FOR h IN names], true) AS date_at,
       coalesce(
           list_position([h LIKE '%index%' AND list_has(split(h, '_'), 'sa') FOR h IN names], true),
           list_position([h LIKE '%index%' AND h NOT LIKE '%nsa%' FOR h IN names], true),
           list_position([h LIKE '%index%' FOR h IN names], true)) AS value_at,
       list_position([h IN ('display_name', 'sector', 'sector_name') FOR h IN names], true)
           AS sector_at
FROM (SELECT *, [lower(c) FOR c IN cells] AS names FROM ({_CSV_LINES}) WHERE n = 1)
WHERE date_at > 0 AND value_at > 0 AND (sector_at > 0 OR feed = 'postings_total')"""

_POSTINGS_LINES = f"""
SELECT if(feed = 'postings_total', 'US_TOTAL', upper({_strip_whitespace_sql("cells[sector_at]")})) AS series_id,
       {_parse_date_sql("cells[date_at]")} AS observation_date, {_parse_number_sql("cells[value_at]")} AS value,
       payload_id, n,
       CASE WHEN ifnull(series_id, '') = '' THEN 'missing_key'
            WHEN observation_date IS NULL THEN 'bad_date'
            WHEN value IS NULL THEN 'bad_value' END AS reason
FROM ({_CSV_LINES}) JOIN ({_USABLE_CSV_HEADERS}) USING (payload_id) WHERE n > 1 AND line <> ''"""

_DEDUPED_POSTINGS = f"""
SELECT series_id, observation_date, min(value) AS value
FROM ({_filter_valid_sql(_POSTINGS_LINES)}) GROUP BY ALL"""

NEW_POSTINGS = f"""
SELECT * FROM ({_DEDUPED_POSTINGS})
ANTI JOIN raw_job_postings USING (series_id, observation_date)"""

_MARKETS = f"""
SELECT *, e->>'id' AS market_id, e->>'question' AS question,
       TRY_CAST(e->>'outcomes' AS JSON)->>'$[*]' AS outcomes,
       TRY_CAST(e->>'outcomePrices' AS JSON)->>'$[*]' AS prices,
       {_parse_number_sql("coalesce(nullif(e->>'volume', ''), '0')")} AS volume,
       {_parse_number_sql("coalesce(nullif(e->>'liquidity', ''), '0')")} AS liquidity,
       {_parse_date_sql("left(e->>'endDate', 10)")} AS end_date,
       regexp_matches(lower(question),
           'unemployment|recession|layoffs|(artificial intelligence|ai) jobs'
           || '|(openai|anthropic|spacex) ipo') AS on_topic
FROM ({_json_elements_sql("'markets'", "$")})"""

_MARKET_OUTCOMES = f"""
SELECT market_id, question, outcome, {_parse_number_sql("price")} AS probability, volume, liquidity, end_date,
       fetched_at::DATE AS snapshot_date, payload_id, n, m
FROM (SELECT *, unnest(outcomes) AS outcome, unnest(prices) AS price,
             generate_subscripts(outcomes, 1) AS m
      FROM ({_MARKETS}) WHERE len(outcomes) = len(prices) AND on_topic)
WHERE market_id IS NOT NULL AND outcome IS NOT NULL
  AND probability + volume + liquidity IS NOT NULL"""

NEW_MARKET_SNAPSHOTS = f"""
SELECT * EXCLUDE (payload_id, n, m)
FROM ({_deduplicate_sql("market_id, outcome, snapshot_date", "payload_id, n, m", _MARKET_OUTCOMES)})
ANTI JOIN raw_prediction_markets USING (market_id, outcome, snapshot_date)"""

REJECTED_PAYLOADS = f"""
SELECT payload_id, feed,
       CASE WHEN list_path IS NULL THEN 'unknown_feed'
            WHEN coalesce({_strip_whitespace_sql("payload")}, '') = '' THEN 'empty'
            WHEN list_path = '' THEN CASE WHEN date_at IS NULL THEN 'bad_header' END
            WHEN body IS NULL THEN 'not_json'
            WHEN coalesce(body->>'status', '') <> ok_status THEN 'bad_status'
            WHEN feed IN ('fred', 'prices') AND request_key IS NULL THEN 'no_request_key'
            WHEN coalesce(json_array_length(body, list_path), 0) = 0 THEN 'no_records' END AS reason
FROM ({_BODIES})
LEFT JOIN ({_USABLE_CSV_HEADERS}) USING (payload_id)
LEFT JOIN (VALUES ('jolts', '$.Results.series', 'REQUEST_SUCCEEDED'),
                  ('cps', '$.Results.series', 'REQUEST_SUCCEEDED'),
                  ('fred', '$.observations', NULL), ('prices', '$.chart.result', NULL),
                  ('news', '$.articles', 'ok'), ('archive', '$.articles', NULL),
                  ('forum', '$.hits', NULL), ('layoffs', '$.data.table.rows', NULL),
                  ('markets', '$', NULL), ('postings_total', '', NULL),
                  ('postings_sector', '', NULL)) AS feeds(feed, list_path, ok_status) USING (feed)
WHERE reason IS NOT NULL"""

PENDING_SERIES_LOADS = f"""
SELECT table_name, date_trunc('month', day)::DATE AS month, count(*) AS unique_rows,
       count(*) - count(stored.day) AS new_rows, count(DISTINCT series) AS series_count,
       min(day) AS first_date, max(day) AS last_date
FROM (SELECT 'raw_fred_series', series_id, observation_date FROM ({_DEDUPED_DATED_OBSERVATIONS})
      UNION SELECT 'raw_stock_prices', ticker, observation_date FROM ({_DEDUPED_CLOSES})
      UNION SELECT 'raw_job_postings', series_id, observation_date FROM ({_DEDUPED_POSTINGS})
) AS pending(table_name, series, day)
LEFT JOIN (SELECT 'raw_fred_series', series_id, observation_date FROM raw_fred_series
           UNION SELECT 'raw_stock_prices', ticker, observation_date FROM raw_stock_prices
           UNION SELECT 'raw_job_postings', series_id, observation_date FROM raw_job_postings
) AS stored(table_name, series, day) USING (table_name, series, day)
GROUP BY ALL"""

BACKFILL_WINDOWS = """
SELECT backfill_id, min(day)::DATE AS window_start, max(day)::DATE + 1 AS window_end
FROM (SELECT backfill_id, unnest(generate_series(
          if(full_history, DATE '2020-01-01', coalesce(from_date, requested_at::DATE - 7)),
          coalesce(to_date, requested_at::DATE), INTERVAL 1 DAY)) AS day
      FROM backfill_requests)
GROUP BY backfill_id, date_trunc('month', day)"""

REJECTED_RECORDS = f"""
WITH records(payload_id, n, m, reason) AS (
    SELECT payload_id, n, m, reason FROM ({_PERIOD_ELEMENTS})
    UNION ALL SELECT payload_id, n, 0, reason FROM ({_DATED_ELEMENTS})
    UNION ALL SELECT payload_id, 1, m, reason FROM ({_CLOSE_PAIRS})
    UNION ALL SELECT payload_id, n, 0, reason FROM ({_NEWS_ELEMENTS})
    UNION ALL SELECT payload_id, n, 0, reason FROM ({_HISTORY_ELEMENTS})
    UNION ALL SELECT payload_id, n, 0, reason FROM ({_POSTINGS_LINES})
    UNION ALL SELECT payload_id, n, 0, CASE WHEN company IS NULL THEN 'missing_key' END
              FROM ({_json_elements_sql("'layoffs'", "$.data.table.rows")})
              LEFT JOIN ({_LAYOFF_RECORDS}) USING (payload_id, n)
    UNION ALL SELECT payload_id, n, 0,
              CASE WHEN on_topic IS NOT true THEN NULL
                   WHEN market_id IS NULL THEN 'missing_key'
                   WHEN (nullif(len(outcomes), 0) = len(prices)) IS NOT true THEN 'bad_lists'
                   WHEN volume + liquidity IS NULL THEN 'bad_value'
                   WHEN list_count(outcomes) + list_count([{_parse_number_sql("p")} FOR p IN prices])
                        < 2 * len(prices) THEN 'bad_outcome' END
              FROM ({_MARKETS}))
SELECT payload_id, (row_number() OVER (PARTITION BY payload_id ORDER BY n, m))::INT AS position,
       feed, reason
FROM records JOIN (SELECT DISTINCT payload_id, feed FROM feed_payloads) USING (payload_id)
QUALIFY reason IS NOT NULL"""

REVISED_VALUES = f"""
WITH winners(table_name, series_id, observation, payload_id, landed_value) AS (
    SELECT 'raw_bls_' || feed, series_id, year || '-' || period, payload_id,
           first(value ORDER BY n, m) FROM ({_PERIOD_OBSERVATIONS}) GROUP BY ALL
    UNION ALL SELECT 'raw_fred_series', series_id, observation_date::VARCHAR, payload_id,
                     first(value ORDER BY n) FROM ({_DATED_OBSERVATIONS}) GROUP BY ALL
    UNION ALL SELECT 'raw_stock_prices', ticker, observation_date::VARCHAR, payload_id,
                     first(close_val ORDER BY m) FROM ({_CLOSES}) GROUP BY ALL
    UNION ALL SELECT 'raw_job_postings', series_id, observation_date::VARCHAR, payload_id,
                     min(value) FROM ({_filter_valid_sql(_POSTINGS_LINES)}) GROUP BY ALL),
landed AS (
    FROM winners JOIN feed_payloads USING (payload_id) WHERE landed_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, series_id, observation
                               ORDER BY fetched_at DESC, payload_id DESC) = 1),
held(table_name, series_id, observation, stored_value, loaded_at) AS (
    SELECT 'raw_bls_jolts', series_id, year || '-' || period, value, loaded_at FROM raw_bls_jolts
    UNION ALL SELECT 'raw_bls_cps', series_id, year || '-' || period, value, loaded_at
              FROM raw_bls_cps
    UNION ALL SELECT 'raw_fred_series', * FROM raw_fred_series
    UNION ALL SELECT 'raw_stock_prices', * FROM raw_stock_prices
    UNION ALL SELECT 'raw_job_postings', * FROM raw_job_postings)
SELECT table_name, series_id, observation, stored_value, landed_value,
       landed_value - stored_value AS change, payload_id
FROM landed
JOIN ({_deduplicate_sql("table_name, series_id, observation", "loaded_at", "FROM held")})
    USING (table_name, series_id, observation)
WHERE fetched_at > loaded_at AND landed_value IS DISTINCT FROM stored_value"""

NEWS_SESSION_COUNTS = f"""
WITH runs AS (
    SELECT run, feed, fetched_through, last_day, if(run = 4, feed = 'news', feed <> 'news') AS turn,
           if(run = 4, DATE '2026-01-01', last_day - if(feed = 'news', 30, 7)) AS first_day
    FROM (VALUES (1, DATE '2026-06-02', DATE '2026-06-02'),
                 (2, DATE '2026-06-29', DATE '2026-06-29'),
                 (3, DATE '2026-06-30', DATE '2026-06-30'),
                 (4, DATE '9999-12-31', DATE '2026-06-21')) AS r(run, fetched_through, last_day),
         unnest(['news', 'archive', 'forum']) AS f(feed)),
records AS ({_NEWS_RECORDS} UNION ALL {_HISTORY_RECORDS}),
bodies AS (
    SELECT payload_id, feed, min(run) AS first_run, min(published_at)::DATE AS span_start,
           max(published_at)::DATE AS span_end
    FROM feed_payloads JOIN runs USING (feed) LEFT JOIN records USING (payload_id, feed)
    WHERE fetched_at::DATE <= fetched_through GROUP BY ALL),
winners AS (
    SELECT run, feed
    FROM records JOIN bodies USING (payload_id, feed) JOIN runs USING (feed)
    ANTI JOIN raw_news_headlines USING (article_id)
    WHERE run >= first_run AND published_at::DATE BETWEEN first_day AND last_day
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY run, turn,
        if(feed = 'news', NULL, date_trunc('month', published_at)), feed, payload_id, n) = 1)
SELECT run, feed, count(*) FILTER (first_run = run) AS new_bodies,
       count(*) FILTER (first_run < run AND span_start <= last_day AND span_end >= first_day)
           AS overlapping_bodies,
       count(*) FILTER (first_run < run) - overlapping_bodies AS skipped_bodies,
       (SELECT count(*) FROM winners AS w WHERE w.run = runs.run AND w.feed = runs.feed) AS inserted
FROM runs LEFT JOIN bodies USING (feed) GROUP BY runs.run, runs.feed"""

_CUMULATIVE_LOAD_COUNTS = f"""
SELECT table_name, added, (SELECT count(DISTINCT (payload_id, fetched_at)) FROM feed_payloads
                           WHERE list_contains(feeds, feed)) AS given
FROM (VALUES
    ('raw_bls_jolts', ['jolts'],
     (SELECT count(*) FROM ({NEW_PERIOD_OBSERVATIONS}) WHERE feed = 'jolts')),
    ('raw_bls_cps', ['cps'], (SELECT count(*) FROM ({NEW_PERIOD_OBSERVATIONS}) WHERE feed = 'cps')),
    ('raw_fred_series', ['fred'], (SELECT count(*) FROM ({NEW_DATED_OBSERVATIONS}))),
    ('raw_stock_prices', ['prices'], (SELECT count(*) FROM ({NEW_CLOSES}))),
    ('raw_layoffs', ['layoffs'], (SELECT count(*) FROM ({NEW_LAYOFF_EVENTS}))),
    ('raw_job_postings', ['postings_total', 'postings_sector'],
     (SELECT count(*) FROM ({NEW_POSTINGS}))),
    ('raw_prediction_markets', ['markets'], (SELECT count(*) FROM ({NEW_MARKET_SNAPSHOTS})))
) AS sources(table_name, feeds, added)"""


def _loaded_through_sql(run_date: str) -> str:
    payloads_sql = f"(FROM feed_payloads WHERE fetched_at::DATE <= '{run_date}')"
    totals_sql = _CUMULATIVE_LOAD_COUNTS.replace("feed_payloads", payloads_sql)
    return f"SELECT DATE '{run_date}' AS run_date, * FROM ({totals_sql})"


FEED_SESSION_COUNTS = f"""
SELECT run_date, table_name, given - lag(given, 1, 0) OVER runs AS opened,
       lag(given, 1, 0) OVER runs AS skipped, added - lag(added, 1, 0) OVER runs AS inserted
FROM ({_loaded_through_sql("2026-06-15")} UNION ALL {_loaded_through_sql("2026-06-30")})
WINDOW runs AS (PARTITION BY table_name ORDER BY run_date)"""
