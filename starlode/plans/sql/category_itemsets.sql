-- The sets of three to six categories in at least 5% of a label's reviews.
-- uses: category_sets
SELECT label, itemset, size, baskets, support FROM category_sets WHERE size >= 3 AND 20 * baskets >= total
