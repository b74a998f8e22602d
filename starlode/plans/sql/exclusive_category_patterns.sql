-- The category sets whose support differs most between the labels.
-- uses: support_contrasts(frequent_category_sets)
SELECT * FROM support_contrasts
