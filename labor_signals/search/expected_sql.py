"""DuckDB reference queries that the tests compare with the results of the exact searches."""

from labor_signals.marts import expected_sql as marts

_WORD_PATTERN = r"'[\pL\p{Nd}]+'"

WORD_ENTRIES = f"""
SELECT word, article_id, count(*) AS occurrences,
       (sum(count(*)) OVER (PARTITION BY article_id))::BIGINT AS article_length,
       count(*) OVER (PARTITION BY word) AS article_count
FROM (SELECT article_id, unnest(regexp_extract_all(lowered, {_WORD_PATTERN})) AS word
      FROM ({marts.ARTICLES}))
GROUP BY word, article_id"""

KEYWORD_HITS = f"""
WITH articles AS ({marts.NEWS_CLASSIFIED}), entries AS ({WORD_ENTRIES}),
corpus AS (SELECT count(*) AS n, (SELECT sum(occurrences) FROM entries) / n AS mean FROM articles),
asked AS (
    SELECT *, unnest(list_distinct(regexp_extract_all(lower(query_text), {_WORD_PATTERN}))) AS word
    FROM search_requests),
scored AS (
    SELECT request_id, article_id, full_text,
           sum(ln(1 + ((SELECT n FROM corpus) - article_count + 0.5) / (article_count + 0.5))
               * 2.2 * occurrences
               / (occurrences + 1.2 * (0.25 + 0.75 * article_length / (SELECT mean FROM corpus)))
           ) AS score
    FROM asked JOIN entries USING (word) JOIN articles USING (article_id)
    WHERE (ifnull(len(categories), 0) = 0 OR list_contains(categories, category))
      AND CASE source_pick WHEN 'forum' THEN source_name = 'Hacker News'
               WHEN 'press' THEN source_name IS DISTINCT FROM 'Hacker News' ELSE true END
      AND ifnull(published_at::DATE >= date_from, true)
      AND ifnull(published_at::DATE <= date_to, true)
    GROUP BY ALL)
SELECT request_id, (row_number() OVER (
           PARTITION BY request_id ORDER BY round(score, 6) DESC, article_id))::INT AS rank,
       article_id, score, full_text
FROM scored QUALIFY rank <= 20"""

NEAREST_TO_LABEL_MEANS = """
WITH components AS (
    SELECT vec_id, label, unnest(embedding)::DOUBLE AS x, generate_subscripts(embedding, 1) AS axis
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND len([x FOR x IN embedding IF x <> 0]) > 0),
means AS (
    SELECT label AS query_label, axis, avg(x) AS q FROM components WHERE label IS NOT NULL
    GROUP BY ALL),
scored AS (
    SELECT query_label, vec_id, sum(q * x) / sqrt(sum(q * q) * sum(x * x)) AS score
    FROM means JOIN components USING (axis) GROUP BY ALL HAVING sum(q * q) > 0)
SELECT query_label, (row_number() OVER (
           PARTITION BY query_label ORDER BY round(score, 6) DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20"""
