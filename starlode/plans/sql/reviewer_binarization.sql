-- The zeros and ones of every numeric profile column under each threshold.
-- uses: profile_numbers
WITH thresholds AS (
    SELECT 'median' AS method, column_name, quantile_cont(value, 0.5) AS threshold FROM profile_numbers GROUP BY ALL
    UNION ALL
    SELECT 'p80', column_name, quantile_cont(value, 0.8) FROM profile_numbers GROUP BY ALL
)
SELECT
    method,
    column_name,
    threshold,
    count(*) FILTER (value IS NULL OR value < threshold - 1e-12) AS zeros,
    count(*) - zeros AS ones,
    ones / count(*) AS one_share
FROM thresholds JOIN profile_numbers USING (column_name)
GROUP BY method, column_name, threshold
