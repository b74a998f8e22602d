-- Every review with every rule antecedent that its items contain.
-- uses: helpful_rule_mining
SELECT review_id, label, antecedent, rules
FROM (SELECT review_id, label, list(item) AS items FROM review_items GROUP BY ALL)
JOIN (SELECT antecedent, count(*) AS rules FROM helpful_rule_mining GROUP BY ALL)
    ON list_has_all(items, string_split(antecedent, ', '))
