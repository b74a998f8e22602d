-- The information gain ratio of each profile feature for the rating class.
-- uses: profile_values
WITH shares AS (
    SELECT
        feature,
        value,
        count(*) OVER (PARTITION BY feature) AS n,
        count(*) OVER (PARTITION BY feature, value, rating_class) / n AS joint,
        count(*) OVER (PARTITION BY feature, value) / n AS of_value,
        count(*) OVER (PARTITION BY feature, rating_class) / n AS of_class
    FROM profile_values
),
scores AS (
    SELECT
        feature,
        greatest(avg(ln(joint / (of_value * of_class))), 0) AS mutual_information,
        IF(count(DISTINCT value) = 1, 0, -avg(log2(of_value + 1e-9))) AS entropy,
        IF(entropy = 0, 0, mutual_information / entropy) AS gain_ratio
    FROM shares
    GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY round(gain_ratio, 9) DESC, feature)::INTEGER AS rank FROM scores
