-- The sets of three to six traits that at least 10% of a label's users have.
-- uses: common_sets(mined_traits)
SELECT label, array_to_string(items, ', ') AS itemset, len(items)::INTEGER AS size, baskets, baskets / total AS support
FROM common_sets
WHERE len(items) >= 3
