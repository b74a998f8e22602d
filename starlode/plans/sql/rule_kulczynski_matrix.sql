-- The antecedent by consequent matrix of each label's twenty category rules with the highest kulczynski.
-- uses: category_rules
WITH chosen AS (
    SELECT * FROM category_rules
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY round(kulczynski, 9) DESC, antecedent, consequent) <= 20
)
SELECT label, antecedent, consequent, coalesce(kulczynski, 0) AS kulczynski
FROM (SELECT DISTINCT label, antecedent FROM chosen)
JOIN (SELECT DISTINCT label, consequent FROM chosen) USING (label)
LEFT JOIN chosen USING (label, antecedent, consequent)
