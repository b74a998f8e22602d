-- The thirty two-word phrases with the highest summed TF-IDF per rating.
-- uses: review_terms, rated_reviews
WITH valued AS (
    SELECT *, term_count * (ln((1 + corpus) / (1 + count(*) OVER (PARTITION BY rating, term))) + 1) AS value
    FROM review_terms
    JOIN (SELECT *, count(*) OVER (PARTITION BY rating) AS corpus FROM rated_reviews) USING (review_id)
    WHERE n = 2
)
SELECT
    rating, term AS phrase, sum(unit) AS weight,
    row_number() OVER (PARTITION BY rating ORDER BY round(sum(unit), 6) DESC, term)::INTEGER AS rank
FROM (SELECT *, value / sqrt(sum(value * value) OVER (PARTITION BY review_id)) AS unit FROM valued)
GROUP BY rating, term
QUALIFY rank <= 30
