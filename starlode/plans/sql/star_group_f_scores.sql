-- How well votes and text length separate the star ratings.
-- uses: review_word_counts
WITH moments AS (
    SELECT
        feature, count(*) AS size, avg(value) AS mean, var_samp(value) AS variance,
        sum(sum(value)) OVER (PARTITION BY feature) / sum(count(*)) OVER (PARTITION BY feature) AS overall
    FROM (
        UNPIVOT (FROM reviews JOIN review_word_counts USING (review_id))
        ON useful, funny, cool, word_count INTO NAME feature VALUE value
    )
    WHERE stars IS NOT NULL
    GROUP BY feature, stars
)
SELECT
    feature,
    count(size)::INTEGER AS group_count,
    sum(size * pow(mean - overall, 2)) / nullif(group_count - 1, 0) AS between_variance,
    avg(variance) AS within_variance,
    between_variance / nullif(within_variance, 0) AS f_score
FROM (SELECT unnest(['useful', 'funny', 'cool', 'word_count']) AS feature) LEFT JOIN moments USING (feature)
GROUP BY feature
