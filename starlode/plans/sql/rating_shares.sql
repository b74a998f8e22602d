-- The share of each rating class, for the feature values that at least 278 businesses have.
-- uses: profile_values
SELECT
    feature,
    value,
    avg((rating_class = 0)::INTEGER) AS p_low,
    avg((rating_class = 1)::INTEGER) AS p_medium,
    avg((rating_class = 2)::INTEGER) AS p_high
FROM profile_values
GROUP BY ALL
HAVING count(*) >= 278
