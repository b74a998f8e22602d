-- The features in which each user reaches the 80th percentile, with the size of the user's class.
-- uses: user_features
SELECT user_id AS basket, label, total, item
FROM (
    UNPIVOT (SELECT *, count(*) OVER (PARTITION BY label) AS total FROM user_features)
    ON COLUMNS(* EXCLUDE (user_id, label, total)) INTO NAME item VALUE value
)
QUALIFY value >= quantile_cont(value, 0.8) OVER (PARTITION BY item) - 1e-9
