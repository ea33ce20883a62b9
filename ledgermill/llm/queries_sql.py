"""Brute-force DuckDB SQL reference implementations of the deterministic corpus queries."""

from ledgermill.llm import line_dedup

URL_VERDICTS = r"""
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
    ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

ARCHIVED_PAGES = r"""
WITH records AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS hex,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    -- Five hexadecimal digits make four of base 32.
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
            ((('0x' || substr(hex, n // 4 * 5 + 1, 5))::BIGINT >> (15 - n % 4 * 5)) & 31) + 1, 1)
        FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM records
"""

_FINITE_VECTORS_SQL = """
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
"""

NEAREST_SIGN_CODES = f"""
WITH codes AS (
    SELECT vec_id, rpad(array_to_string([if(x > 0, '1', '0') FOR x IN vector], ''),
        ((len(vector) + 7) // 8 * 8)::INTEGER, '0') AS code
    FROM ({_FINITE_VECTORS_SQL})
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id, hamming(q.code, c.code)::INTEGER AS distance
    FROM codes q JOIN codes c ON length(q.code) = length(c.code)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id)::INTEGER AS rank,
    vec_id, distance
FROM distances QUALIFY rank <= 10
"""

# Connected components. Requires a preceding ``links(id, other)`` CTE with edges in both directions.
_CLUSTERS_CTE = """
reachable(id, other) AS (
    SELECT id, other FROM links
    UNION SELECT r.id, l.other FROM reachable r JOIN links l ON r.other = l.id
), classes AS (
    SELECT * FROM (SELECT id, count(*) AS n_links FROM links GROUP BY id)
    JOIN (SELECT id, min(other) AS smallest FROM reachable GROUP BY id) USING (id)
)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE vectors AS (
    SELECT *, list_dot_product(vector, vector) AS square
    FROM (SELECT * REPLACE ([coalesce(x, 0) FOR x IN vector] AS vector) FROM ({_FINITE_VECTORS_SQL}))
    WHERE square > 0
), links AS (
    SELECT a.vec_id AS id, b.vec_id AS other
    FROM vectors a JOIN vectors b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id
        AND list_dot_product(a.vector, b.vector) / sqrt(a.square * b.square) >= 0.93
), {_CLUSTERS_CTE}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(smallest, vec_id) AS component_id,
    coalesce(smallest, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN classes ON vec_id = id
"""

_REMOVE_BOILERPLATE_CTE = r"""
cut AS (
    SELECT *, if(text <> '', string_split(text, chr(10)), []) AS lines,
        count(*) OVER (PARTITION BY site) AS site_pages
    FROM given
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (
        SELECT id, site, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM cut
    )
), counted AS (
    SELECT *, count(DISTINCT id) OVER (PARTITION BY site, bare) AS line_pages FROM lines
), kept AS (
    SELECT id, string_agg(line, chr(10) ORDER BY place) AS kept_text, count(*) AS kept_lines
    FROM counted WHERE bare = '' OR line_pages = 1 OR line_pages * 20 <= site_pages
    GROUP BY id
), cleaned AS (
    SELECT id, site, if(text IS NULL, NULL, coalesce(kept_text, '')) AS text,
        len(lines) AS n_lines, len(lines) - coalesce(kept_lines, 0) AS n_lines_removed
    FROM cut LEFT JOIN kept USING (id)
)"""

TEXTS_WITHOUT_BOILERPLATE = f"""
WITH given AS (SELECT doc_id AS id, source AS site, text FROM documents), {_REMOVE_BOILERPLATE_CTE}
SELECT id AS doc_id, text, n_lines, n_lines_removed FROM cleaned
"""

PAGES_WITHOUT_BOILERPLATE = rf"""
WITH given AS (
    SELECT page_id AS id, host AS site, regexp_replace(
        html, '(?i)<({line_dedup.BLOCK_ELEMENTS})[\x20\x09-\x0D/>]', chr(10) || '\0', 'g') AS text
    FROM pages JOIN ({URL_VERDICTS}) USING (page_id)
), {_REMOVE_BOILERPLATE_CTE}
SELECT id AS page_id, site AS host, text AS html, n_lines, n_lines_removed FROM cleaned
"""

SIMILAR_DOCUMENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
        lead(word, 3) OVER text) AS shingle
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), {_CLUSTERS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN classes ON doc_id = id
"""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS passage
    FROM words
), judged AS (
    SELECT *, place + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
