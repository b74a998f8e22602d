-- The true supports under both labels of the category sets that are frequent under either.
-- uses: category_itemsets
SELECT
    itemset,
    sum(IF(label = 1, support, 0)) AS support_helpful,
    sum(IF(label = 0, support, 0)) AS support_unhelpful,
    support_helpful - support_unhelpful AS support_diff
FROM category_sets
WHERE itemset IN (SELECT itemset FROM category_itemsets)
GROUP BY itemset
