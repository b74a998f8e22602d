-- The sets in at least 10% of a label's baskets, found by intersecting the baskets of their items.
-- The statement that uses this one names the rows (basket, label, total, item, max_size) as its input.
WITH RECURSIVE single AS (
    SELECT label, total, max_size, item, list(number) AS holders
    FROM (SELECT *, dense_rank() OVER (ORDER BY basket) AS number FROM $input)
    GROUP BY ALL
    HAVING 10 * count(*) >= total
),
grown AS (
    SELECT label, total, [item] AS items, holders FROM single
    UNION ALL
    SELECT label, total, list_append(items, item), list_intersect(grown.holders, single.holders) AS shared
    FROM grown JOIN single USING (label, total)
    WHERE item > items[-1] AND len(items) < max_size AND 10 * len(shared) >= total
)
SELECT label, items, len(holders) AS baskets, total FROM grown
