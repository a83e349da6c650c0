"""DuckDB reference SQL, used in tests to verify the corpus queries that SQL can express."""

_LOWERCASED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALISED_WORDS = (
    rf"regexp_extract_all({_LOWERCASED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_NORMALISED_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_NORMALISED_WORDS} AS words, least(len(words), 10) AS n FROM benchmark),
grams AS (
    SELECT item_id, n, words[i:i + n - 1] AS gram
    FROM items, unnest(range(1, len(words) - n + 2)) AS places(i) WHERE n > 0),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + n)) AS place
    FROM (SELECT doc_id, i, words[i:i + n - 1] AS gram
          FROM docs, (SELECT DISTINCT n FROM grams),
               unnest(range(1, len(words) - n + 2)) AS places(i))
    JOIN grams USING (gram))
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
       coalesce(len(met), 0) AS n_items,
       sha256(coalesce(array_to_string(met, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs
LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item)) AS met
           FROM hits GROUP BY doc_id) USING (doc_id)"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE
docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASED_TEXT}, {_WORD_PATTERN}) AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(w[i:i + 4], ' ') AS shingle
    FROM docs, unnest(range(1, greatest(len(w) - 3, 2))) AS places(i) WHERE len(w) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM docs
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
       min(origin) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
FROM reached r GROUP BY doc_id"""

REPEATED_PASSAGES = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS w FROM documents),
words AS (SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS i, len(w) AS n FROM docs),
runs AS (
    SELECT *, string_agg(word, ' ') OVER (
                  PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS run
    FROM words),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS removed
    FROM (SELECT doc_id, word, i,
                 i + 50 <= n AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats
          FROM runs))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a, usable b
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.9),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION SELECT other, origin FROM reached JOIN links USING (vec_id))
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached r GROUP BY vec_id"""


def _cluster_assignment_sql(centroids_table: str) -> str:
    return f"""
    SELECT row_no, vec_id, point, cluster, centroid,
           list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(point, centroid)]) AS distance
    FROM points, {centroids_table}
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1"""


def _lloyd_iteration_sql(number: int) -> str:
    """Build the CTE for one iteration of Lloyd's algorithm.

    Integer division truncates, so each sum is first rounded down to a multiple of the count.
    """
    return f"""
    centroids_{number + 1} AS MATERIALIZED (
        SELECT cluster, coalesce(mean, centroid) AS centroid
        FROM centroids_{number} LEFT JOIN (
            SELECT cluster, list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY i) AS mean
            FROM (SELECT cluster, i, sum(point[i]) AS total, count(*) AS n
                  FROM ({_cluster_assignment_sql(f"centroids_{number}")}), range(1, 65) AS places(i)
                  GROUP BY ALL)
            GROUP BY cluster) USING (cluster))"""


EMBEDDING_CLUSTERS = f"""
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id,
           [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])),
centroids_0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS cluster,
           point AS centroid
    FROM points QUALIFY cluster < 8),
{",".join(map(_lloyd_iteration_sql, range(10)))}
SELECT vec_id, cluster, distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM ({_cluster_assignment_sql("centroids_10")})"""
