-- The rules of the rule classifier.
-- uses: common_sets(helpful_items), strong_rules(common_sets)
SELECT * EXCLUDE (label) FROM strong_rules WHERE round(kulczynski, 13) > 0.75
