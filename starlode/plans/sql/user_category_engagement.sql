-- The share of every user's reviews in each of the fifty top categories.
-- uses: top_review_categories
SELECT user_id, category, count(*) AS reviews, count(*) / total AS share
FROM (
    SELECT user_id, total, unnest(list_distinct(listed)) AS category
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS total FROM categorised_reviews)
)
WHERE category IN (SELECT category FROM top_review_categories WHERE rank <= 50)
GROUP BY user_id, category, total
