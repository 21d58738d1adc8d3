"""DuckDB reference implementations of the queries in `queries`, to the extent they can be expressed in SQL."""

_ASCII_LOWER_EXPR = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS_EXPR = rf"regexp_extract_all({_ASCII_LOWER_EXPR.format("coalesce(text, '')")}, '[^\x20\x09-\x0D]+')"
_LINE_KEY_EXPR = _ASCII_LOWER_EXPR.format(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

DEDUPLICATED_LINES = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split),
keyed AS (SELECT *, {_LINE_KEY_EXPR} AS key FROM lines),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (SELECT *, coalesce(keeper <> doc_id, false) AS dropped FROM keyed LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position, len(words) AS n FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w,
                                      lead(word, 4) OVER w) AS shingle
    FROM words
    WINDOW w AS (PARTITION BY doc_id ORDER BY position)
    QUALIFY position <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS overlap
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * overlap >= 75 * (x.size + y.size - overlap)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

# All columns of `language_model_scores` except the trained model's score. Requires a `crc32` UDF registered in DuckDB.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest(list_append({_WORDS_EXPR}, ' ')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           coalesce(list_sum(list_transform(q.vector, lambda x, i: x * v.vector[i])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""
