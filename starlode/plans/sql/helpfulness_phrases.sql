-- The two-word phrases whose mean TF-IDF differs most between helpful and unhelpful reviews.
-- uses: review_terms
WITH labelled AS (
    SELECT review_id, useful >= 2 AS helpful, count(*) OVER () AS corpus, count(*) OVER (PARTITION BY helpful) AS peers
    FROM reviews WHERE useful IS NOT NULL
),
valued AS (
    SELECT *, term_count * (ln((1 + corpus) / (1 + count(*) OVER (PARTITION BY term))) + 1) AS value
    FROM review_terms JOIN labelled USING (review_id)
    WHERE n = 2
),
phrases AS (
    SELECT
        term AS phrase,
        sum(IF(helpful, unit / peers, 0)) AS mean_helpful,
        sum(IF(helpful, 0, unit / peers)) AS mean_unhelpful,
        mean_helpful - mean_unhelpful AS difference
    FROM (SELECT *, value / sqrt(sum(value * value) OVER (PARTITION BY review_id)) AS unit FROM valued)
    GROUP BY term
)
SELECT
    side,
    row_number() OVER (PARTITION BY side ORDER BY sign * round(difference, 9), phrase)::INTEGER AS rank,
    phrases.*
FROM phrases, (VALUES ('helpful', -1), ('unhelpful', 1)) AS sides(side, sign)
QUALIFY rank <= 50
