-- The category sets in at least 5% of a label's reviews.
-- uses: category_sets
SELECT label, items, baskets, total FROM category_sets WHERE size > 0 AND 20 * baskets >= total
