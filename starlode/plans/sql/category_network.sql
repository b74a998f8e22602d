-- Pairs of categories, weighted by the frequent sets that hold both.
-- uses: category_sets
SELECT label, category_a, category_b, count(*) AS itemsets, sum(support) AS weight
FROM category_sets, unnest(items) AS a(category_a), unnest(items) AS b(category_b)
WHERE 100 * baskets >= total AND category_a < category_b
GROUP BY ALL
