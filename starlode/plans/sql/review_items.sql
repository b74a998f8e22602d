-- The items of every review for the rule classifier: its top categories and top-fifth traits.
-- uses: review_features
SELECT review_id, label, item
FROM (
    UNPIVOT review_features
    ON stars, cool, word_count, review_count, useful_user, funny_user, cool_user, friend_count, fans,
        average_stars, account_years, month_reviews, month_std
    INTO NAME item VALUE value
)
QUALIFY value >= quantile_cont(value, 0.8) OVER (PARTITION BY item) - 1e-9
UNION
SELECT review_id, label, unnest(top_categories) FROM review_features
