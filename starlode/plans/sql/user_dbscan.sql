-- Density clusters of users with radius 1.5 and five neighbours.
-- uses: user_distances
WITH RECURSIVE near AS (SELECT user_id, other FROM user_distances WHERE distance <= 1.5),
cores AS (SELECT user_id FROM near GROUP BY user_id HAVING count(*) >= 5),
links AS (SELECT * FROM near JOIN cores USING (user_id)),
reached(founder, user_id) AS (
    SELECT other, other FROM links GROUP BY other HAVING other = min(user_id)
    UNION
    SELECT founder, other FROM reached JOIN links USING (user_id)
),
assigned AS (
    SELECT user_id, dense_rank() OVER (ORDER BY min(founder)) - 1 AS cluster FROM reached GROUP BY user_id
)
SELECT
    user_id,
    coalesce(cluster, -1)::INTEGER AS cluster,
    CASE WHEN user_id IN (FROM cores) THEN 'core' WHEN cluster IS NULL THEN 'noise' ELSE 'border' END AS role
FROM user_features LEFT JOIN assigned USING (user_id)
