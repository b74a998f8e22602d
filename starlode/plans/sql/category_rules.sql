-- The association rules between categories, per label.
-- uses: strong_rules(frequent_category_sets)
SELECT * FROM strong_rules
