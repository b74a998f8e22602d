-- The sets of four or more categories in at least 5% of the reviews of a city and label.
-- uses: category_subsets
SELECT
    city, label, array_to_string(items, ', ') AS itemset, len(items)::INTEGER AS size, baskets,
    baskets / total AS support
FROM (SELECT *, max(baskets) OVER (PARTITION BY city, label) AS total FROM category_subsets)
WHERE len(items) >= 4 AND 20 * baskets >= total
