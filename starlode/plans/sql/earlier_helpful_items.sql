-- The items of the helpful reviews before 2021.
-- uses: items_by_earlier_limits
SELECT
    review_id AS basket, label, (SELECT sum(label) FROM review_features WHERE days_since_start < 731) AS total,
    item, 8 AS max_size
FROM items_by_earlier_limits
WHERE label = 1 AND earlier
