-- The items of every review, with trait limits taken from the reviews before 2021.
-- uses: review_features
SELECT review_id, label, days_since_start < 731 AS earlier, item
FROM (
    UNPIVOT review_features
    ON stars, cool, word_count, review_count, useful_user, funny_user, cool_user, friend_count, fans,
        average_stars, account_years, month_reviews, month_std
    INTO NAME item VALUE value
)
QUALIFY value >= quantile_cont(IF(days_since_start < 731, value, NULL), 0.8) OVER (PARTITION BY item) - 1e-9
UNION
SELECT review_id, label, days_since_start < 731, unnest(top_categories) FROM review_features
