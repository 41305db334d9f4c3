"""DuckDB reference queries that the tests compare with the Spark analysis results."""

from labor_signals.marts import expected_sql as marts


def _fear_with_spikes_sql(group_by: str, partition_clause: str = "") -> str:
    return f"""
    SELECT *, CASE WHEN count(*) OVER w >= 4 THEN avg(fear_share_pct) OVER w END AS spike_baseline,
           ifnull(headline_count >= 20 AND fear_share_pct - spike_baseline
                  - 2 * stddev_samp(fear_share_pct) OVER w > 1e-9, false) AS is_spike
    FROM (SELECT {group_by}, {marts.FEAR_COUNTS} FROM ({marts.LABELLED_ARTICLES}) GROUP BY {group_by})
    WINDOW w AS ({partition_clause} ORDER BY month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)"""


def _correlation_sql(x: str, y: str) -> str:
    return f"""CASE WHEN count(DISTINCT {x}) FILTER ({y} IS NOT NULL) > 1
    AND count(DISTINCT {y}) FILTER ({x} IS NOT NULL) > 1 THEN corr({x}, {y}) END"""


def _has_term_sql(terms: str) -> str:
    return rf"regexp_matches(lowered, '(^|[^\pL\p{{Nd}}])({terms})($|[^\pL\p{{Nd}}])')"


_MONTHLY_FEAR = _fear_with_spikes_sql("month")

FEAR_VS_LAYOFFS = f"""
SELECT month, headline_count, fear_share_pct, ai_causal_share_pct, spike_baseline, is_spike,
       fyi_tech_layoffs
FROM ({_MONTHLY_FEAR}) LEFT JOIN ({marts.MONTHLY_TECH_LAYOFFS}) USING (month)"""

FEAR_SPIKE_FIGURES = f"""
SELECT month, (row_number() OVER (ORDER BY month DESC))::INT AS position, headline_count,
       fear_share_pct, spike_baseline
FROM ({_MONTHLY_FEAR}) WHERE is_spike"""

OUTLET_FEAR_SPIKES = f"""
SELECT source_name, month, headline_count, fear_share_pct, spike_baseline, is_spike
FROM ({_fear_with_spikes_sql("source_name, month", "PARTITION BY source_name")})
WHERE source_name IS NOT NULL"""

FEAR_SHARE_BY_SOURCE = f"""
SELECT month, if(source_group = 'tech_community', 'Tech community', 'Mainstream press') AS series,
       headline_count, fear_share_pct
FROM ({marts.MONTHLY_NEWS_FEAR_INDEX})
UNION ALL SELECT month, 'All sources', headline_count, fear_share_pct FROM ({_MONTHLY_FEAR})"""

YEARLY_FEAR_SUMMARY = f"""
SELECT year(month)::INT AS year, sum(headline_count)::BIGINT AS headlines,
       100 * sum(fear_headline_count) / headlines AS fear_share_pct,
       100 * sum(ai_causal_count) / headlines AS ai_causal_share_pct,
       avg(fyi_tech_layoffs) AS tech_layoffs_per_month,
       avg(unemployment_rate) AS avg_unemployment_rate
FROM ({_MONTHLY_FEAR}) JOIN ({marts.LAYOFF_PANEL}) USING (month) GROUP BY 1"""

FEAR_LAYOFF_CORRELATION = f"""
SELECT count(*) AS month_count,
       {_correlation_sql("fear_share_pct", "bls_total_layoffs")} AS corr_fear_bls,
       {_correlation_sql("fear_share_pct", "fyi_tech_layoffs")} AS corr_fear_tech
FROM ({_MONTHLY_FEAR}) JOIN ({marts.LAYOFF_PANEL}) USING (month) WHERE headline_count >= 20"""

LAYOFF_CORRELATION = f"""
SELECT count(*) AS month_count, min(month) AS first_month, max(month) AS last_month,
       {_correlation_sql("bls_total_layoffs", "fyi_tech_layoffs")} AS corr_bls_tech
FROM ({marts.LAYOFF_PANEL})"""

LAYOFF_TREND_COMPARISON = f"""
SELECT month, unnest(['tech', 'economy_tenth']) AS series,
       unnest([fyi_tech_layoffs::DOUBLE, bls_total_layoffs / 10]) AS persons
FROM ({marts.LAYOFF_PANEL})"""

# The all-null row ensures that every measure has an output row, even when the input is empty.
LAYOFF_CONTROL_CORRELATIONS = f"""
SELECT measure, count(level) AS month_count,
       {_correlation_sql("level", "ifnull(fyi_tech_layoffs, 0)")} AS correlation
FROM (SELECT * FROM ({marts.MACRO_MONTHLY}) LEFT JOIN ({marts.MONTHLY_TECH_LAYOFFS}) USING (month)
      UNION ALL BY NAME SELECT NULL AS month)
UNPIVOT INCLUDE NULLS (level FOR measure IN (
    unemployment_rate, youth_unemployment_rate, fed_funds_rate, cpi_yoy_pct, core_cpi_yoy_pct,
    postings_total_idx, postings_software_idx, sp500_return_pct, qqq_return_pct))
GROUP BY measure"""

SERIES_LAYOFF_CORRELATIONS = f"""
SELECT series_id, count(fyi_tech_layoffs) AS month_count,
       {_correlation_sql("level", "fyi_tech_layoffs")} AS correlation
FROM (SELECT series_id, month, max(value) AS level FROM ({marts.MONTHLY_TURNOVER})
      WHERE series_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
LEFT JOIN ({marts.MONTHLY_TECH_LAYOFFS}) USING (month) GROUP BY series_id"""

LAYOFFS_BY_INDUSTRY = f"""
SELECT month, avg(value) FILTER (series_id = 'JTS510000000000000LDL') AS information_k,
       avg(value) FILTER (series_id = 'JTS540099000000000LDL') AS professional_business_k,
       avg(value) FILTER (series_id = 'JTS600000000000000LDL') AS education_health_k
FROM ({marts.MONTHLY_TURNOVER}) WHERE year >= 2020 GROUP BY month
HAVING coalesce(information_k, professional_business_k, education_health_k) IS NOT NULL"""

HIRING_FIRING_CYCLE = f"""
SELECT month, series, value AS level_k
FROM ({marts.MONTHLY_TURNOVER})
JOIN (VALUES ('JTS000000000000000JOL', 'Job openings'), ('JTS000000000000000HIL', 'Hires'),
             ('JTS000000000000000QUL', 'Quits'), ('JTS000000000000000LDL', 'Layoffs & discharges')
) AS names(series_id, series) USING (series_id)
WHERE year >= 2020"""

WEEKLY_LAYOFFS = f"""
SELECT date_trunc('week', laid_off_date)::DATE AS week_start,
       sum(laid_off_count)::BIGINT AS laid_off
FROM ({marts.LAYOFFS_CLEAN}) GROUP BY 1"""

TOP_LAYOFF_GROUPS = f"""
SELECT dimension, (row_number() OVER (
           PARTITION BY dimension ORDER BY sum(laid_off_count) DESC, group_name))::INT AS rank,
       group_name, sum(laid_off_count)::BIGINT AS laid_off
FROM ({marts.LAYOFFS_CLEAN}) UNPIVOT (group_name FOR dimension IN (industry, stage))
GROUP BY dimension, group_name QUALIFY rank <= 10"""

LARGEST_LAYOFF_EVENTS = """
SELECT (row_number() OVER (
           ORDER BY ifnull(laid_off_count, 0) DESC, laid_off_date DESC, layoff_id, loaded_at
       ))::INT AS rank,
       layoff_id, company, industry, ifnull(laid_off_count, 0) AS laid_off_count, stage, country,
       laid_off_date
FROM raw_layoffs WHERE company IS NOT NULL AND laid_off_date >= '2020-01-01' QUALIFY rank <= 15"""

LATEST_READINGS = """
SELECT table_name, series_id, observation_date, value,
       lag(observation_date) OVER w AS previous_date, value - lag(value) OVER w AS change
FROM (SELECT table_name, series_id, observation_date, first(value ORDER BY loaded_at) AS value
      FROM (SELECT 'raw_fred_series' AS table_name, * FROM raw_fred_series
            UNION ALL SELECT 'raw_job_postings', * FROM raw_job_postings
            UNION ALL SELECT 'raw_stock_prices', * FROM raw_stock_prices)
      WHERE observation_date IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY table_name, series_id ORDER BY observation_date)
QUALIFY lead(observation_date) OVER w IS NULL"""

LATEST_INDICATORS = f"""
SELECT claims.observation_date AS claims_date, claims.value AS latest_claims,
       claims.change AS claims_change, labour.month AS unemployment_month, labour.unemployment_rate,
       odds.month AS recession_month, odds.avg_probability AS recession_probability
FROM (SELECT 1)
LEFT JOIN ({LATEST_READINGS}) AS claims ON table_name = 'raw_fred_series' AND series_id = 'ICSA'
LEFT JOIN (FROM ({marts.REPORTING_MONTHS}) ORDER BY month DESC LIMIT 1) AS labour ON true
LEFT JOIN (FROM ({marts.MONTHLY_ODDS}) WHERE market_category = 'recession'
           ORDER BY month DESC LIMIT 1) AS odds ON true"""

LATEST_MACRO_READINGS = f"""
WITH macro AS ({marts.MACRO_MONTHLY})
SELECT prices.month AS inflation_month, prices.cpi_yoy_pct, prices.core_cpi_yoy_pct,
       prices.fed_funds_rate, market.month AS market_month, market.sp500_return_pct
FROM (SELECT max(month) FILTER (cpi_yoy_pct IS NOT NULL) AS priced,
             max(month) FILTER (sp500_return_pct IS NOT NULL) AS traded FROM macro)
LEFT JOIN macro AS prices ON prices.month = priced
LEFT JOIN macro AS market ON market.month = traded"""

MARKET_VS_TECH_REBASED = f"""
SELECT month, (sp500_close / nullif(first(sp500_close) OVER w, 0) - 1) * 100 AS sp500_change_pct,
       (qqq_close / nullif(first(qqq_close) OVER w, 0) - 1) * 100 AS qqq_change_pct
FROM ({marts.MACRO_MONTHLY}) WHERE sp500_close IS NOT NULL AND qqq_close IS NOT NULL
WINDOW w AS (ORDER BY month)"""

DISPLACEMENT_SIGNALS = f"""
SELECT * FROM (
    SELECT month, unnest(['postings', 'postings', 'unemployment', 'unemployment']) AS chart,
           unnest(['All postings', 'Software development', 'Overall', 'Ages 20-24']) AS series,
           unnest([postings_total_idx, postings_software_idx, unemployment_rate,
                   youth_unemployment_rate]) AS value
    FROM ({marts.MACRO_MONTHLY}))
WHERE value IS NOT NULL"""

ODDS_BY_CATEGORY = f"""
SELECT * FROM (
    PIVOT ({marts.MONTHLY_ODDS})
    ON market_category IN ('recession', 'unemployment', 'layoffs', 'openai_ipo', 'anthropic_ipo',
                           'spacex_ipo', 'ai_jobs', 'other')
    USING max(avg_probability) GROUP BY month)"""

DIGEST_FIGURES_NEWEST_FIRST = f"""
SELECT month, (row_number() OVER (ORDER BY month DESC))::INT AS position, unemployment_rate,
       bls_total_layoffs_k, fyi_tech_layoffs, qqq_return, msft_return
FROM ({marts.INTEGRATED_FIGURES})"""

NORMALIZED_PRICES = """
WITH daily AS (
    SELECT ticker, observation_date, avg(close_val) AS close_val FROM raw_stock_prices
    WHERE observation_date IS NOT NULL AND close_val IS NOT NULL GROUP BY ALL),
base AS (FROM daily QUALIFY observation_date = min(observation_date) OVER ())
SELECT daily.*, (daily.close_val / nullif(base.close_val, 0) - 1) * 100 AS change_pct
FROM daily LEFT JOIN base USING (ticker)"""

WATCHLIST_PRICE_CHANGES = f"""
SELECT * FROM (
    PIVOT (FROM ({NORMALIZED_PRICES})
           WHERE ticker IN ('^GSPC', 'QQQ', 'MSFT', 'GOOGL', 'AMZN', 'META', 'NVDA', 'TSLA'))
    ON ticker IN ('^GSPC' AS sp500, 'QQQ' AS qqq, 'MSFT' AS msft, 'GOOGL' AS googl, 'AMZN' AS amzn,
                  'META' AS meta, 'NVDA' AS nvda, 'TSLA' AS tsla)
    USING max(change_pct) GROUP BY observation_date)"""

WEEKLY_JOBLESS_CLAIMS = """
SELECT observation_date, first(value ORDER BY loaded_at) AS initial_claims
FROM raw_fred_series WHERE series_id = 'ICSA' AND observation_date >= '2020-01-01' GROUP BY ALL"""

SERIES_COVERAGE = """
SELECT table_name, count(DISTINCT series) AS series_count, min(day) AS first_date,
       max(day) AS last_date,
       if(first_date < '2020-01-01', DATE '2020-01-01', first_date) AS default_start
FROM unnest(['raw_bls_jolts', 'raw_bls_cps', 'raw_fred_series', 'raw_job_postings',
             'raw_stock_prices']) AS tables(table_name)
LEFT JOIN (
    SELECT 'raw_bls_jolts', series_id, try_strptime(year || period, '%YM%m')::DATE
    FROM raw_bls_jolts
    UNION SELECT 'raw_bls_cps', series_id, try_strptime(year || period, '%YM%m')::DATE
    FROM raw_bls_cps
    UNION SELECT 'raw_fred_series', series_id, observation_date FROM raw_fred_series
    UNION SELECT 'raw_job_postings', series_id, observation_date FROM raw_job_postings
    UNION SELECT 'raw_stock_prices', ticker, observation_date FROM raw_stock_prices
) AS dated(source, series, day) ON source = table_name AND series IS NOT NULL AND day IS NOT NULL
GROUP BY table_name"""

REPORTING_MONTHS_NEWEST_FIRST = f"""
SELECT month, (row_number() OVER (ORDER BY month DESC))::INT AS position
FROM ({marts.REPORTING_MONTHS})"""

SERIES_YEARLY_CHANGE = """
SELECT *, (value / nullif(lag(value, 12) OVER (PARTITION BY series_id ORDER BY month), 0) - 1) * 100
          AS yoy_pct
FROM (SELECT series_id, date_trunc('month', observation_date)::DATE AS month, avg(value) AS value
      FROM raw_fred_series WHERE value IS NOT NULL AND observation_date >= '2019-01-01'
      GROUP BY ALL)
QUALIFY month >= '2020-01-01'"""

SERIES_CALENDAR_CHANGE = """
WITH monthly AS (
    SELECT series_id, date_trunc('month', observation_date)::DATE AS month, avg(value) AS value
    FROM raw_fred_series WHERE value IS NOT NULL GROUP BY ALL)
SELECT now.*, (now.value / nullif(base.value, 0) - 1) * 100 AS yoy_pct
FROM monthly AS now
LEFT JOIN monthly AS base
    ON base.series_id = now.series_id AND base.month = now.month - INTERVAL 1 YEAR
WHERE now.month >= '2020-01-01'"""

LAYOFF_EVENT_COVERAGE = rf"""
WITH events AS (
    SELECT *, [word FOR word IN regexp_extract_all(lower(company), '[\pL\p{{Nd}}]+')
               IF word NOT IN ('inc', 'labs', 'systems', 'söhne')] AS name
    FROM raw_layoffs WHERE company IS NOT NULL AND laid_off_date >= '2020-01-01'
    QUALIFY row_number() OVER (PARTITION BY layoff_id ORDER BY loaded_at) = 1),
articles AS (
    SELECT *, regexp_extract_all(lowered, '[\pL\p{{Nd}}]+') AS words
    FROM ({marts.LABELLED_ARTICLES})),
covering AS (
    SELECT layoff_id, articles.* FROM events JOIN articles
        ON published_at::DATE BETWEEN laid_off_date - 14 AND laid_off_date + 14
    WHERE len(name) > 0 AND list_has_all(words, name))
SELECT layoff_id, company, laid_off_date, laid_off_count, count(article_id) AS article_count,
       count(*) FILTER (is_fear) AS fear_count, count(*) FILTER (ai_causal_flag) AS ai_causal_count,
       first(article_id ORDER BY published_at, article_id) AS first_article_id
FROM events LEFT JOIN covering USING (layoff_id) GROUP BY ALL"""

IPO_PROXY_PANEL = f"""
WITH proxies(target_company, ticker) AS (
    VALUES ('OpenAI', 'MSFT'), ('Anthropic', 'GOOGL'), ('Anthropic', 'AMZN'), ('SpaceX', 'TSLA'),
           ('Tech Sector', 'QQQ')),
news AS (
    SELECT *, date_trunc('month', published_at)::DATE AS month FROM ({marts.NEWS_IPO_CLASSIFIED})),
stocks AS ({marts.STOCK_MONTHLY_PERFORMANCE}),
panel AS (SELECT target_company, ticker, month FROM proxies JOIN news USING (target_company)
          UNION SELECT target_company, ticker, month FROM proxies JOIN stocks USING (ticker))
SELECT panel.*, count(article_id) AS headline_count,
       count(*) FILTER (category = 'ipo_optimism') AS optimism_count,
       count(*) FILTER (category = 'ipo_pessimism') AS pessimism_count,
       own.monthly_return_pct AS proxy_return_pct,
       own.monthly_return_pct - market.monthly_return_pct AS excess_return_pct,
       odds.avg_probability AS ipo_probability
FROM panel
LEFT JOIN news USING (target_company, month)
LEFT JOIN stocks AS own USING (ticker, month)
LEFT JOIN stocks AS market ON market.ticker = '^GSPC' AND market.month = panel.month
LEFT JOIN ({marts.MONTHLY_ODDS}) AS odds
    ON market_category = lower(panel.target_company) || '_ipo' AND odds.month = panel.month
GROUP BY ALL"""

SERIES_SPIKES = """
SELECT *, avg(value) OVER w AS baseline, baseline + 2 * stddev_samp(value) OVER w AS threshold
FROM (SELECT series_id, observation_date, first(value ORDER BY loaded_at) AS value
      FROM raw_fred_series WHERE observation_date IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
WINDOW w AS (
    PARTITION BY series_id ORDER BY observation_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w >= 4 AND value - threshold > 1e-9"""

_MARKERS = """(VALUES (DATE '2022-03-16', 'First Fed hike'), (DATE '2022-11-30', 'ChatGPT'),
    (DATE '2023-03-14', 'GPT-4')) AS markers(marker_date, label)"""

SIGNALS_AROUND_MILESTONES = f"""
WITH articles AS (
    SELECT *, published_at::DATE AS day,
           if(source_name = 'Hacker News', 'tech_community', 'mainstream_press') AS segment
    FROM ({marts.LABELLED_ARTICLES})),
readings(signal, segment, day, x) AS (
    SELECT 'fear_share_pct', segment, day, 100 * is_fear::DOUBLE FROM articles
    UNION ALL SELECT 'ai_causal_share_pct', segment, day, 100 * ai_causal_flag::DOUBLE FROM articles
    UNION ALL SELECT 'tech_layoffs', industry, laid_off_date, laid_off_count
              FROM ({marts.LAYOFFS_CLEAN})
    UNION ALL SELECT 'postings_index', series_id, observation_date, value FROM raw_job_postings)
SELECT marker_date, label, signal, segment, count(was) AS before_count, count(now) AS after_count,
       if(signal = 'tech_layoffs', ifnull(sum(was), 0), avg(was)) AS before_value,
       if(signal = 'tech_layoffs', ifnull(sum(now), 0), avg(now)) AS after_value
FROM (SELECT *, if(day < marker_date, x, NULL) AS was, if(day < marker_date, NULL, x) AS now
      FROM readings JOIN {_MARKERS} ON day - marker_date BETWEEN -365 AND 364
      WHERE segment IS NOT NULL AND x IS NOT NULL)
GROUP BY marker_date, label, signal, segment"""

SERIES_EVENT_MARKERS = f"""
SELECT series_id, marker_date, label, first_date, last_date
FROM (SELECT series_id, min(observation_date) AS first_date, max(observation_date) AS last_date
      FROM raw_fred_series WHERE value IS NOT NULL GROUP BY ALL)
JOIN {_MARKERS} ON marker_date BETWEEN first_date AND last_date"""

ARTICLES_BY_TOPIC = f"""
WITH articles AS ({marts.ARTICLES})
SELECT topic, article_id, published_at, full_text FROM (
    SELECT 'job_cuts' AS topic, * FROM articles
    WHERE {_has_term_sql("tech layoffs|ai layoffs|job displacement")}
    UNION ALL SELECT 'ai_and_work', * FROM articles
    WHERE {_has_term_sql("artificial intelligence")} AND {_has_term_sql("layoffs|jobs|workers|automation")}
    UNION ALL SELECT 'listings', * FROM articles
    WHERE {_has_term_sql("openai|anthropic|spacex")} AND {_has_term_sql("ipo|valuation")})"""

MONTHLY_DISTINCTIVE_WORDS = rf"""
WITH articles AS ({marts.LABELLED_ARTICLES}),
votes AS (
    SELECT month, word, category, count(DISTINCT article_id) AS n
    FROM (SELECT *, unnest(regexp_extract_all(lowered, '[\pL\p{{Nd}}]+')) AS word FROM articles)
    GROUP BY ALL),
scored AS (
    SELECT month, word, sum(n)::BIGINT AS article_count,
           article_count * ln((SELECT count(DISTINCT month) FROM articles)
                              / count(*) OVER (PARTITION BY word)) AS score,
           first(category ORDER BY n DESC, category) AS top_category
    FROM votes GROUP BY month, word)
SELECT month,
       (row_number() OVER (PARTITION BY month ORDER BY round(score, 6) DESC, word))::INT AS rank,
       word, article_count, score, top_category
FROM scored QUALIFY rank <= 5"""

IPO_SENTIMENT_BY_COMPANY = f"""
SELECT * FROM (
    PIVOT ({marts.NEWS_IPO_CLASSIFIED})
    ON category IN ('ipo_optimism', 'ipo_pessimism', 'valuation_hype', 'layoff_fear', 'neutral')
    USING count(*) GROUP BY target_company)"""

LATEST_IPO_HEADLINES = f"""
SELECT selection, (row_number() OVER (
           PARTITION BY selection ORDER BY published_at DESC, article_id))::INT AS rank,
       article_id, target_company, category, full_text, source_name, published_at
FROM ({marts.NEWS_IPO_CLASSIFIED})
JOIN unnest(['All', 'OpenAI', 'Anthropic', 'SpaceX']) AS selections(selection)
    ON selection IN ('All', target_company)
QUALIFY rank <= 10"""
