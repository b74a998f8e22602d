-- How many reviews each antecedent matches, and how often it is right.
-- uses: rule_matches
SELECT
    antecedent,
    rules,
    count(*) AS matched,
    count(*) FILTER (antecedents = 1) AS sole_matches,
    count(*) / (SELECT count(*) FROM review_features) AS coverage,
    avg(label) AS "precision",
    sum(label) / (SELECT sum(label) FROM review_features) AS recall
FROM (SELECT *, count(*) OVER (PARTITION BY review_id) AS antecedents FROM rule_matches)
GROUP BY antecedent, rules
