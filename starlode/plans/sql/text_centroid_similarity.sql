-- The cosine of every review's TF-IDF vector to the mean vector of each label.
-- uses: review_terms
WITH labels AS (SELECT review_id, (useful >= 2)::INTEGER AS label FROM reviews),
terms AS (
    SELECT term, ln((1 + (SELECT count(label) FROM labels)) / (1 + count(*))) + 1 AS idf
    FROM review_terms JOIN labels USING (review_id)
    WHERE label IS NOT NULL
    GROUP BY term
),
weights AS (
    SELECT
        review_id, term,
        term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY review_id)) AS weight
    FROM review_terms JOIN terms USING (term)
),
centres AS (
    SELECT label AS centre, term, sum(weight) / sqrt(sum(pow(sum(weight), 2)) OVER (PARTITION BY label)) AS unit
    FROM weights JOIN labels USING (review_id)
    GROUP BY label, term
)
SELECT
    review_id,
    label,
    coalesce(sum(weight * unit) FILTER (centre = 1), 0) AS sim_helpful,
    coalesce(sum(weight * unit) FILTER (centre = 0), 0) AS sim_unhelpful
FROM labels LEFT JOIN weights USING (review_id) LEFT JOIN centres USING (term)
GROUP BY review_id, label
