"""DuckDB SQL reference implementations of selected corpus queries. Tests compare the Spark jobs against them."""

BASE_LICENSE_MENTIONS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
           unnest([array_to_string(words[i + 1 : i + 4], ' ') || ' ' FOR i IN range(len(words))]) AS run
    FROM split
), places AS (
    SELECT doc_id, start, CASE WHEN starts_with(run, 'gnu general public license ') THEN 'gpl'
                               WHEN starts_with(run, 'apache license ') THEN 'apache'
                               WHEN starts_with(run, 'cc by ') THEN 'cc-by'
                               WHEN starts_with(run, 'mit license ') THEN 'mit' END AS label
    FROM runs WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), runs AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word,
           unnest([array_to_string(words[i + 1 : i + 13], ' ') FOR i IN range(len(words) - 12)]) AS run
    FROM split
), judged AS (
    SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS is_repeat FROM runs
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY start ROWS 12 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY start) FILTER (NOT is_removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
