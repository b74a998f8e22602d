-- The sets of five or six profile values that at least one business in a thousand has.
-- uses: profile_values
WITH baskets AS (
    SELECT list_sort(list(feature || '=' || value) || ['rating_class=' || rating_class]) AS items
    FROM profile_values
    GROUP BY business_id, rating_class
)
SELECT
    itemset,
    len(itemset)::INTEGER AS size,
    count(*) AS businesses,
    count(*) / (SELECT count(*) FROM baskets) AS support
FROM (
    SELECT [item FOR item IN items IF item <> omitted] AS itemset
    FROM (SELECT items, unnest(items || ['']) AS omitted FROM baskets)
)
GROUP BY itemset
HAVING 1000 * count(*) >= (SELECT count(*) FROM baskets)
