-- The vote of the five nearest labelled reviews, found by comparing all pairs.
-- uses: usable_vectors
WITH nearest AS (
    SELECT query.review_id, known.review_id AS neighbour, known.label, list_distance(query.vector, known.vector) AS gap
    FROM usable_vectors AS query, usable_vectors AS known
    WHERE query.reviewed AND query.label IS NULL AND known.label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query.review_id ORDER BY gap, neighbour) <= 5
)
SELECT
    review_id,
    list(neighbour ORDER BY gap, neighbour) AS neighbour_ids,
    max(gap) AS farthest,
    avg(label) AS probability,
    (avg(label) > 0.5)::INTEGER AS prediction
FROM nearest
GROUP BY review_id
