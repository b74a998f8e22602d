-- The association rules between user traits, per label.
-- uses: common_sets(mined_traits), strong_rules(common_sets)
SELECT * FROM strong_rules
