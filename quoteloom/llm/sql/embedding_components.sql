WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE try(list_cosine_similarity(a.vector, b.vector)) >= 0.95
),
reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reachable r JOIN links l ON l.vec_id = r.reached
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(reached) AS component_id, min(reached) = vec_id AS kept
FROM reachable r
GROUP BY vec_id
