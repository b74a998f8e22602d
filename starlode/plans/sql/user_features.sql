-- The mean review features of every user.
-- uses: review_features
SELECT
    user_id,
    avg(COLUMNS(* EXCLUDE (review_id, user_id, business_id, city, top_categories, label))),
    (5 * sum(useful) >= 6 * count(*))::INTEGER AS label
FROM review_features
GROUP BY user_id
