"""Brute-force DuckDB SQL reference implementations of the exact searches in `queries`, over the same tables."""

_QUANTIZED_VECTORS = """
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS steps
    FROM embeddings
    WHERE len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))
"""
_SCORE = "coalesce(list_sum(list_transform(list_zip(a.steps, b.steps), lambda pair: pair[1] * pair[2])), 0)::BIGINT"

NEAREST_EMBEDDINGS = f"""
WITH vectors AS MATERIALIZED ({_QUANTIZED_VECTORS}),
pairs AS (
    SELECT a.vec_id AS query_id, b.vec_id, {_SCORE} AS score
    FROM vectors a JOIN vectors b ON b.vec_id <> a.vec_id
    WHERE a.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM pairs
QUALIFY rank <= 5
"""

HARD_NEGATIVES = f"""
WITH vectors AS MATERIALIZED (SELECT * FROM ({_QUANTIZED_VECTORS}) WHERE label IS NOT NULL),
pairs AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS alike, {_SCORE} AS score
    FROM vectors a JOIN vectors b ON b.vec_id <> a.vec_id
    WHERE a.vec_id % 100 = 0
),
positives AS (
    SELECT * FROM pairs WHERE alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT
    anchor_id,
    p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INTEGER AS rank,
    n.vec_id AS negative_id,
    p.score AS positive_score,
    n.score AS negative_score
FROM positives p JOIN pairs n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score::HUGEINT BETWEEN 80 * p.score::HUGEINT AND 100 * p.score::HUGEINT
QUALIFY rank <= 5
"""

_TERMS = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
))"""

BENCHMARK_MATCHES = f"""
WITH counts AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY doc_id),
corpus AS (SELECT count(*) AS n_docs, sum(n) AS n_terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, corpus
    GROUP BY term, n_docs
),
norms AS (SELECT doc_id, 100 - 90 + (90 * n * n_docs) // n_terms AS m FROM lengths, corpus),
asked AS (SELECT DISTINCT * FROM (SELECT item_id, {_TERMS} AS term FROM benchmark)),
scores AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
