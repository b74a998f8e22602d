-- The sets of two to six categories with a keyword in at least 1% of a label's reviews.
-- uses: category_sets
SELECT label, itemset, size, baskets, support
FROM category_sets
WHERE size >= 2 AND 100 * baskets >= total AND list_has_any(items, ['Bars', 'Sushi Bars'])
