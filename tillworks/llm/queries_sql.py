"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

# Texts are hex-encoded (two digits per byte) so they can be sliced at any byte offset.
PASSAGE_REMOVALS = """
WITH texts AS (
    SELECT doc_id, hex(ifnull(text, '')) AS digits, strlen(digits) // 2 AS n FROM documents),
windows AS (
    SELECT doc_id, unnest(starts) AS start, unnest([bytes[s + 1 : s + 200] FOR s IN starts]) AS seen
    FROM (SELECT doc_id, unhex(digits) AS bytes, range(n - 199) AS starts FROM texts)),
repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY seen) > 1
    UNION ALL SELECT doc_id, n FROM texts),
gaps AS (
    SELECT doc_id, start AS until,
           lag(start + 200) OVER (PARTITION BY doc_id ORDER BY start) AS since
    FROM repeated QUALIFY since IS NULL OR since < until),
kept AS (
    SELECT doc_id, n, until, digits[2 * ifnull(since, 0) + 1 : 2 * until] AS digits
    FROM gaps JOIN texts USING (doc_id))
SELECT doc_id, n AS n_bytes, (n - sum(strlen(digits)) // 2)::BIGINT AS n_removed,
       count(*) FILTER (until < n) AS n_spans,
       sha256(unhex(string_agg(digits, '' ORDER BY until))) AS kept_sha256
FROM kept GROUP BY doc_id, n
"""
