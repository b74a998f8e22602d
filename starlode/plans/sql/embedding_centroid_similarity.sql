-- The cosine of every review's vector to the mean unit vector of each label.
-- uses: usable_vectors
WITH centres AS (
    SELECT label, list(mean ORDER BY dimension) AS centre, sqrt(sum(mean * mean)) AS length
    FROM (
        SELECT label, dimension, avg(value) AS mean
        FROM (SELECT label, unnest(unit) AS value, unnest(range(32)) AS dimension FROM usable_vectors)
        GROUP BY ALL
    )
    GROUP BY label
)
SELECT
    review_id,
    v.label,
    coalesce(list_dot_product(unit, helpful.centre) / nullif(helpful.length, 0), 0) AS sim_helpful,
    coalesce(list_dot_product(unit, unhelpful.centre) / nullif(unhelpful.length, 0), 0) AS sim_unhelpful
FROM usable_vectors AS v
LEFT JOIN centres AS helpful ON helpful.label = 1
LEFT JOIN centres AS unhelpful ON unhelpful.label = 0
WHERE reviewed
