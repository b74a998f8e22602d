-- Reviews from 2021 on, with the rules of the earlier ones that they match.
-- uses: common_sets(earlier_helpful_items), strong_rules(common_sets)
SELECT
    review_id, later.label,
    count(antecedent) OVER (PARTITION BY review_id) AS matched_rules,
    (antecedent IS NOT NULL)::INTEGER AS prediction,
    antecedent, consequent, kulczynski
FROM (FROM review_features WHERE days_since_start >= 731) AS later
LEFT JOIN (SELECT review_id, list(item) AS items FROM items_by_earlier_limits GROUP BY ALL) USING (review_id)
LEFT JOIN (FROM strong_rules WHERE round(kulczynski, 13) > 0.75) ON list_has_all(items, string_split(antecedent, ', '))
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY round(kulczynski, 9) DESC, antecedent, consequent) = 1
