-- The seven leading exclusive category patterns of each side as mirrored bars.
-- uses: exclusive_category_patterns
SELECT side, rank, itemset AS pattern, IF(side = 'helpful', support_diff, -abs(support_diff)) AS bar
FROM exclusive_category_patterns
WHERE rank <= 7
