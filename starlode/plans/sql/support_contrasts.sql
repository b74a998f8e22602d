-- The fifty sets of three or more items on each side whose support differs most between the labels.
-- The statement that uses this one names the frequent sets (label, items, baskets, total) as its input.
WITH compared AS (
    SELECT
        array_to_string(items, ', ') AS itemset,
        len(items)::INTEGER AS size,
        coalesce(sum(baskets / total) FILTER (label = 1), 0) AS support_helpful,
        coalesce(sum(baskets / total) FILTER (label = 0), 0) AS support_unhelpful,
        support_helpful - support_unhelpful AS support_diff
    FROM $input
    WHERE len(items) >= 3
    GROUP BY items
)
SELECT
    side,
    row_number() OVER (PARTITION BY side ORDER BY sign * round(support_diff, 9), itemset)::INTEGER AS rank,
    compared.*
FROM compared, (VALUES ('helpful', -1), ('unhelpful', 1)) AS sides(side, sign)
QUALIFY rank <= 50
