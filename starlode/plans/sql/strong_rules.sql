-- The rules with three or more antecedent items and a lift of at least 1.2, with their measures.
-- The statement that uses this one names the frequent sets (label, items, baskets, total) as its input.
WITH splits AS (
    SELECT
        *,
        [item FOR item, place IN items IF (mask >> (place - 1)) & 1 = 1] AS given,
        [item FOR item, place IN items IF (mask >> (place - 1)) & 1 = 0] AS implied
    FROM (SELECT *, unnest(range((1 << len(items)) - 1)) AS mask FROM $input)
    WHERE bit_count(mask) >= 3
),
supports AS (
    SELECT
        splits.label, given, implied,
        splits.baskets / splits.total AS s, x.baskets / x.total AS a, y.baskets / y.total AS c
    FROM splits
    JOIN $input AS x ON x.label = splits.label AND x.items = given
    JOIN $input AS y ON y.label = splits.label AND y.items = implied
    WHERE 5 * splits.baskets * splits.total >= 6 * x.baskets * y.baskets
)
SELECT
    label,
    array_to_string(given, ', ') AS antecedent,
    array_to_string(implied, ', ') AS consequent,
    a AS antecedent_support,
    c AS consequent_support,
    s AS support,
    s / a AS confidence,
    confidence / c AS lift,
    1::DOUBLE AS representativity,
    s - a * c AS leverage,
    IF(s = a, 'infinity'::DOUBLE, (1 - c) / (1 - confidence)) AS conviction,
    leverage / greatest(s * (1 - a), a * (c - s)) AS zhang,
    s / (a + c - s) AS jaccard,
    (confidence - c) / (1 - c) AS certainty,
    (s / a + s / c) / 2 AS kulczynski
FROM supports
