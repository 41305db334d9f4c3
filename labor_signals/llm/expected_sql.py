"""The results that DuckDB SQL can state, by the plainest means. The tests compare the two."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SUBSTRING_DEDUP_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
repeated AS (
    SELECT doc_id, place FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id
),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS words, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id,
       len(split.words) AS n_words,
       len(split.words) - coalesce(kept.words, 0) AS n_removed,
       sha256(coalesce(kept.text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

WORD_TOTALS_SQL = f"""
SELECT source, lang, count(*) AS n_docs, sum(len({_WORDS}))::BIGINT AS n_tokens
FROM documents
GROUP BY source, lang
"""
