-- The probability of each rating class for every well-supported feature value.
-- uses: profile_values
SELECT *, row_number() OVER (PARTITION BY feature, rating_class ORDER BY probability DESC, value)::INTEGER AS rank
FROM (
    SELECT
        feature,
        value,
        class AS rating_class,
        count(*) FILTER (rating_class = class) AS businesses,
        count(*) AS total,
        count(*) FILTER (rating_class = class) / count(*) AS probability
    FROM (SELECT *, unnest([0, 1, 2]) AS class FROM profile_values)
    GROUP BY feature, value, class
    HAVING count(*) >= 278
)
