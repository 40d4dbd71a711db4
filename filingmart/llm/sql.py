"""Brute-force DuckDB SQL reference implementations of the deterministic corpus queries."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SHINGLE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BENCHMARK_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _word_ngrams_sql(table: str, key: str, word_pattern: str, n: int) -> str:
    """Build a subquery with a row per word position (``place``) and up to ``n`` words starting there (``ahead``)."""
    return f"""(
        SELECT {key}, place, list(word) OVER (
            PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING
        ) AS ahead
        FROM (
            SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM (SELECT {key}, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{word_pattern}') AS words FROM {table})
        )
    )"""


ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, first_id, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           min(page_id) OVER (PARTITION BY payload) AS first_id, payload_bytes >= 100 AND page_id > first_id AS revisits
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(ahead, ' ') AS shingle
    FROM {_word_ngrams_sql("documents", "doc_id", _SHINGLE_WORD_PATTERN, 5)} WHERE len(ahead) = 5 OR place = 1
),
entries AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM entries) USING (doc_id) GROUP BY doc_id
"""

CONTAMINATION_COUNTS_SQL = f"""
WITH windows AS MATERIALIZED (
    SELECT item_id, len(ahead) AS width, array_to_string(ahead, ' ') AS gram
    FROM {_word_ngrams_sql("benchmark", "item_id", _BENCHMARK_WORD_PATTERN, 10)} WHERE len(ahead) = 10 OR place = 1
),
places AS MATERIALIZED {_word_ngrams_sql("documents", "doc_id", _BENCHMARK_WORD_PATTERN, 10)},
grams AS (
    SELECT doc_id, place, width, array_to_string(ahead[1:width], ' ') AS gram
    FROM places, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) word FROM grams JOIN windows USING (width, gram))
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n, 0) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids IS NOT NULL AS contaminated
FROM documents LEFT JOIN (SELECT doc_id, count(*) AS n FROM places GROUP BY ALL) USING (doc_id)
LEFT JOIN hits USING (doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
QUALIFY rank <= 10
"""
