"""DuckDB equivalents of the corpus jobs that can be expressed in SQL. The queries read a ``documents`` view."""

from string import ascii_lowercase, ascii_uppercase

_ALPHABETS = f"'{ascii_uppercase}', '{ascii_lowercase}'"

GROUP_EXACT_DUPLICATES = f"""
WITH texts AS (SELECT doc_id, translate(coalesce(text, ''), {_ALPHABETS}) AS normalised FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(normalised) AS text_sha256
FROM texts
WINDOW equal AS (PARTITION BY normalised)
"""

DROP_REPEATED_LINES = f"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)), {_ALPHABETS}) AS key FROM lines
),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (SELECT *, coalesce(keeper <> doc_id, false) AS dropped FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""
