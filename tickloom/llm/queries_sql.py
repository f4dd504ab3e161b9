"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{_UPPER}', '{_LOWER}'), '{_WORD_PATTERN}') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
    min(reached) = doc_id AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

WARC_REVISITS = """
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    )
)
"""

BACKOFF_SCORES = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{_UPPER}', '{_LOWER}'), '{_WORD_PATTERN}') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), endings AS (
    SELECT doc_id, place, word, lag(word) OVER in_order || ' ' || word AS two,
        lag(word, 2) OVER in_order || ' ' || two AS three
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), grams AS (
    SELECT doc_id, place, unnest(range(4)) AS n, unnest(['', word, two, three]) AS gram FROM endings
), counted AS (
    SELECT doc_id, place, n,
        count(*) OVER (PARTITION BY gram) - count(*) OVER (PARTITION BY gram, doc_id) AS elsewhere
    FROM grams WHERE gram IS NOT NULL
), longest AS (
    SELECT g.doc_id, max(g.n) AS matched, least(g.place, 3) - max(g.n) AS backoffs,
        arg_max(if(g.n = 0, 1 / (g.elsewhere + 1), g.elsewhere / c.elsewhere), g.n) AS frequency
    FROM counted g LEFT JOIN counted c
        ON c.doc_id = g.doc_id AND c.n = g.n - 1 AND c.place = greatest(g.place - 1, 1)
    WHERE g.n = 0 OR g.elsewhere > 0 GROUP BY g.doc_id, g.place
)
SELECT doc_id, count(matched) AS n_words,
    coalesce(sum(log10(frequency) + backoffs * log10(0.4)), 0) AS log10_score,
    coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs, count(*) FILTER (matched = 0) AS n_unknown,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN longest USING (doc_id) GROUP BY doc_id
"""
