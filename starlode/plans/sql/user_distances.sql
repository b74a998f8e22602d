-- The distances between all pairs of users, by their standardised features and label.
-- uses: user_features
WITH points AS (
    SELECT user_id, list(scaled ORDER BY feature) AS point
    FROM (
        SELECT *, coalesce((value - avg(value) OVER same) / nullif(stddev_pop(value) OVER same, 0), 0) AS scaled
        FROM (UNPIVOT user_features ON COLUMNS(* EXCLUDE (user_id)) INTO NAME feature VALUE value)
        WINDOW same AS (PARTITION BY feature)
    )
    GROUP BY user_id
)
SELECT a.user_id, b.user_id AS other, list_distance(a.point, b.point) AS distance FROM points AS a, points AS b
