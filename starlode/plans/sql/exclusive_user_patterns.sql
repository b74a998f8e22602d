-- The trait sets whose support differs most between the labels.
-- uses: common_sets(contrasted_traits), support_contrasts(common_sets)
SELECT * FROM support_contrasts
