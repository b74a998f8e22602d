-- Business attributes as clean name and value rows.
-- uses: attribute_strings
SELECT
    business_id,
    IF(name = 'RestaurantsPriceRange2', 'price_range', name) AS attribute,
    IF(name = 'WiFi', nullif(regexp_extract(value, 'no|free|paid'), ''), value) AS value
FROM attribute_strings
WHERE NOT (name = 'BusinessParking' AND value LIKE '{%')
UNION ALL
SELECT
    business_id,
    'BusinessParking_' || unnest(regexp_extract_all(value, '''([^'']*)'': *(True|False|None)', 1)),
    unnest(regexp_extract_all(value, '''([^'']*)'': *(True|False|None)', 2))
FROM attribute_strings
WHERE name = 'BusinessParking' AND regexp_full_match(value, '\{( *''[^'']*'': *(True|False|None) *,?)+\}')
