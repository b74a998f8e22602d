-- Unit vectors, standardised with the moments of the labelled reviews.
-- uses: usable_vectors
WITH cells AS (
    SELECT review_id, label IS NOT NULL AS fitted, norm, unnest(unit) AS value, unnest(range(32)) AS dimension
    FROM usable_vectors
),
moments AS (SELECT dimension, avg(value) AS mean, stddev_pop(value) AS deviation FROM cells WHERE fitted GROUP BY ALL)
SELECT
    review_id, fitted, norm,
    list((value - mean) / IF(deviation = 0, 1, deviation) ORDER BY dimension) FILTER (mean IS NOT NULL) AS scaled
FROM cells LEFT JOIN moments USING (dimension)
GROUP BY ALL
