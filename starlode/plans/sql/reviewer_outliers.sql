-- Every user's largest z-score and the columns in which it reaches 3.
-- uses: profile_numbers
SELECT
    user_id,
    max(z) AS max_abs_z,
    coalesce(list(column_name ORDER BY column_name) FILTER (z >= 3), []) AS outlier_columns,
    count(*) FILTER (z >= 3) > 0 AS is_outlier
FROM (
    SELECT *, abs(value - avg(value) OVER same) / nullif(stddev_samp(value) OVER same, 0) AS z
    FROM profile_numbers
    WINDOW same AS (PARTITION BY column_name)
)
GROUP BY user_id
