-- The items of helpful reviews.
-- uses: review_items
SELECT review_id AS basket, label, (SELECT sum(label) FROM review_features) AS total, item, 8 AS max_size
FROM review_items
WHERE label = 1
