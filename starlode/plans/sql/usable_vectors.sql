-- The embeddings of 32 finite values, with their length, their unit vector and their review's label.
WITH finite AS MATERIALIZED (
    SELECT review_id, embedding::DOUBLE[] AS vector
    FROM review_vectors
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
)
SELECT *, [x / IF(norm = 0, 1, norm) FOR x IN vector] AS unit
FROM (SELECT *, sqrt(list_dot_product(vector, vector)) AS norm FROM finite)
LEFT JOIN (SELECT review_id, (useful >= 2)::INTEGER AS label, true AS reviewed FROM reviews) USING (review_id)
