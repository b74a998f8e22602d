-- Every subset of every category basket, the empty one included, counted per city and label.
-- uses: category_baskets
SELECT city, label, subset AS items, sum(weight)::BIGINT AS baskets
FROM (
    SELECT *, [item FOR item, place IN items IF (mask >> (place - 1)) & 1 = 1] AS subset
    FROM (SELECT *, unnest(range(1 << len(items))) AS mask FROM category_baskets)
)
GROUP BY ALL
