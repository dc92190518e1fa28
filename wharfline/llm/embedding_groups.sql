-- For vectors with unique ids and one length.
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS near, b.vec_id AS far FROM usable AS a, usable AS b
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS near FROM embeddings UNION SELECT vec_id, far FROM reached JOIN links USING (near)
), components AS (
    SELECT vec_id, min(near) AS component_id FROM reached GROUP BY 1
)
SELECT vec_id, (SELECT count(*) FROM links WHERE near = vec_id) AS n_links, component_id, vec_id = component_id AS kept
FROM components
