-- The ten category rules with the highest lift per label, between nodes numbered in text order.
-- uses: category_rules
WITH links AS (
    SELECT
        label,
        row_number() OVER (PARTITION BY label ORDER BY round(lift, 9) DESC, antecedent, consequent)::INTEGER AS rank,
        antecedent, consequent, lift
    FROM category_rules
    QUALIFY rank <= 10
)
SELECT
    links.*,
    len(nodes)::INTEGER AS node_count,
    list_position(nodes, antecedent) - 1 AS source_node,
    list_position(nodes, consequent) - 1 AS target_node
FROM links
JOIN (
    SELECT label, list_sort(list_distinct(list(antecedent) || list(consequent))) AS nodes FROM links GROUP BY label
) USING (label)
