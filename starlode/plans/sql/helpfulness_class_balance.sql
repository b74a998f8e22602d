-- Count, share and balancing weight of each label.
SELECT
    label,
    count(useful) AS reviews,
    count(useful) / nullif(sum(count(useful)) OVER (), 0) AS share,
    sum(count(useful)) OVER () / nullif(2 * count(useful), 0) AS class_weight
FROM (VALUES (0), (1)) AS labels(label) LEFT JOIN reviews ON (useful >= 2)::INTEGER = label
GROUP BY label
