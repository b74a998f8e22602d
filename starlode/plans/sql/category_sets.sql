-- Every set of up to six categories with its count and support per label.
-- uses: category_subsets
SELECT
    label,
    items,
    array_to_string(items, ', ') AS itemset,
    len(items)::INTEGER AS size,
    sum(baskets)::BIGINT AS baskets,
    max(sum(baskets)) OVER (PARTITION BY label) AS total,
    sum(baskets) / total AS support
FROM category_subsets
WHERE len(items) <= 6
GROUP BY label, items
