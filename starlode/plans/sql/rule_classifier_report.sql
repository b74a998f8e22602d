-- Confusion counts and class scores of the rule classifier on all reviews.
-- uses: rule_matches
WITH predicted AS (
    SELECT label, (review_id IN (SELECT review_id FROM rule_matches))::INTEGER AS prediction FROM review_features
),
classes AS (
    SELECT
        class,
        count(*) FILTER (label = class) AS actual,
        count(*) FILTER (label = class AND prediction = 0) AS predicted_0,
        count(*) FILTER (label = class AND prediction = 1) AS predicted_1,
        coalesce(avg((label = class)::INTEGER) FILTER (prediction = class), 0) AS p,
        coalesce(avg((prediction = class)::INTEGER) FILTER (label = class), 0) AS r,
        IF(p + r = 0, 0, 2 * p * r / (p + r)) AS f,
        coalesce(avg((label = prediction)::INTEGER), 0) AS accuracy
    FROM (VALUES (0), (1)) AS labels(class) LEFT JOIN predicted ON true
    GROUP BY class
)
SELECT
    scope,
    sum(actual)::BIGINT AS actual,
    sum(predicted_0)::BIGINT AS predicted_0,
    sum(predicted_1)::BIGINT AS predicted_1,
    sum(p * weight) / greatest(sum(weight), 1) AS "precision",
    sum(r * weight) / greatest(sum(weight), 1) AS recall,
    sum(f * weight) / greatest(sum(weight), 1) AS f1,
    max(accuracy) AS accuracy
FROM (
    SELECT *, unnest([class::VARCHAR, 'macro', 'weighted']) AS scope, unnest([1, 1, actual]) AS weight FROM classes
)
GROUP BY scope
