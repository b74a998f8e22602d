-- The support of each city's frequent sets under both labels.
-- uses: city_itemsets
SELECT
    city,
    itemset,
    coalesce(helpful.support, 0) AS support_helpful,
    coalesce(unhelpful.support, 0) AS support_unhelpful,
    support_helpful - support_unhelpful AS support_diff
FROM (SELECT * FROM city_itemsets WHERE label = 1) AS helpful
FULL JOIN (SELECT * FROM city_itemsets WHERE label = 0) AS unhelpful USING (city, itemset)
