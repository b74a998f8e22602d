-- The ROC AUC of single review features, from the mean rank of the helpful reviews.
-- uses: review_word_counts
WITH ranked AS (
    SELECT
        feature,
        useful >= 2 AS helpful,
        (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM (
        UNPIVOT (FROM reviews JOIN review_word_counts USING (review_id))
        ON stars, funny, cool, word_count INTO NAME feature VALUE value
    )
    WHERE useful IS NOT NULL
    WINDOW ascending AS (PARTITION BY feature ORDER BY value)
)
SELECT
    feature,
    count(*) FILTER (helpful) AS positives,
    count(*) FILTER (NOT helpful) AS negatives,
    (avg(mid_rank) FILTER (helpful) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM (SELECT unnest(['stars', 'funny', 'cool', 'word_count']) AS feature) LEFT JOIN ranked USING (feature)
GROUP BY feature
