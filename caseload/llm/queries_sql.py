"""DuckDB equivalents of the ``queries`` that can be fully expressed in SQL. Assumes input tables have unique ids."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, sign(len(words)))), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_SQL)} AS words FROM documents)),
postings AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target FROM postings AS a JOIN postings AS b USING (shingle)
    GROUP BY source, target, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT doc_id, target FROM reached JOIN links ON other = source),
degrees AS (SELECT source AS doc_id, count(*) AS degree FROM links WHERE source <> target GROUP BY source)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id, count(*) AS component_size,
    coalesce(degree, 0) AS n_links
FROM sets JOIN reached USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY ALL
"""

REPEATED_PASSAGE_DIGESTS = f"""
WITH places AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents)),
passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM places),
copies AS (
    SELECT doc_id, place, word,
        place + 19 <= size AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_copy
    FROM passages),
judged AS (
    SELECT *, bool_or(is_copy) OVER (in_text ROWS 19 PRECEDING) AS removed,
        bool_or(is_copy) OVER (in_text ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM copies WINDOW in_text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
    count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_repeats
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(
        range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * i + 1:5 * i + 5])::INTEGER + 1]
    ), '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY payload) AS original
    FROM pages)
"""
