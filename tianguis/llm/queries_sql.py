"""Brute-force DuckDB SQL reference implementations for a subset of the queries."""

_SMALLEST_REACHABLE = """
reached(id, other) AS (
    SELECT a, b FROM links
    UNION
    SELECT id, b FROM reached JOIN links ON other = a
),
roots AS (SELECT id, min(other) AS root FROM reached GROUP BY id)"""

LINE_DEDUP = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS nth FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (
    SELECT *, coalesce(doc_id = keeper, true) AS stays FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY nth) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

EMBEDDING_DEDUP = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM usable one JOIN usable other
        ON one.label = other.label AND len(one.v) = len(other.v) AND one.vec_id != other.vec_id
    WHERE list_cosine_similarity(one.v, other.v) >= 0.98
),{_SMALLEST_REACHABLE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    coalesce(root, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN roots ON id = vec_id
"""

TOP_K_SEARCH = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT asking.vec_id AS query_id, offered.vec_id,
        list_dot_product(asking.v, offered.v)::BIGINT AS score
    FROM usable asking JOIN usable offered ON asking.vec_id != offered.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

JACCARD_JOIN = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS parts
    FROM documents
),
words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS nth, len(parts) AS n
    FROM split
),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w)
            AS shingle
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY nth)
    QUALIFY nth <= greatest(n - 3, 1)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM sized one JOIN sized other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),{_SMALLEST_REACHABLE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(root, doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN roots ON id = doc_id
"""
