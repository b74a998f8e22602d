-- The nulls in every column of the five raw tables.
WITH flags AS (
    SELECT 'businesses' AS entity, to_json(t) AS is_null FROM (SELECT COLUMNS(*) IS NULL FROM businesses) AS t
    UNION ALL SELECT 'reviews', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM reviews) AS t
    UNION ALL SELECT 'reviewers', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM reviewers) AS t
    UNION ALL SELECT 'checkins', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM checkins) AS t
    UNION ALL SELECT 'tips', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM tips) AS t
)
SELECT
    entity,
    column_name,
    count(*) AS total_rows,
    count(*) FILTER ((is_null ->> column_name) = 'true') AS missing,
    count(*) FILTER (is_null::VARCHAR LIKE '%:true%') AS incomplete_rows
FROM (SELECT *, unnest(json_keys(is_null)) AS column_name FROM flags)
GROUP BY ALL
