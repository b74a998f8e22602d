-- Labelled reviews as baskets of top categories; equal baskets are one row with a weight.
-- uses: categorised_reviews
WITH labelled AS (SELECT * FROM categorised_reviews WHERE useful IS NOT NULL),
vocabulary AS (
    SELECT category FROM (SELECT unnest(listed) AS category FROM labelled)
    GROUP BY category ORDER BY count(*) DESC, category LIMIT 100
)
SELECT city, label, items, count(*) AS weight
FROM (
    SELECT
        city,
        (useful >= 2)::INTEGER AS label,
        list_sort(list_intersect(listed, (SELECT list(category) FROM vocabulary))) AS items
    FROM labelled
)
GROUP BY ALL
