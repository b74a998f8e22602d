-- Main category, price, traffic, hours and rating class of every business.
-- uses: checkin_counts, opening_spans, attribute_strings
WITH measured AS (
    SELECT business_id, city, stars, categories, checkin_count, coalesce(total, 0) AS minutes
    FROM businesses
    JOIN checkin_counts USING (business_id)
    LEFT JOIN (
        SELECT business_id, sum(span + IF(span < 0, 1440, 0)) AS total FROM opening_spans GROUP BY ALL
    ) USING (business_id)
),
edged AS (
    SELECT
        *,
        ['Low', 'Medium', 'High', 'Very High'] AS bins,
        quantile_cont(checkin_count, [0.25, 0.5, 0.75]) OVER () AS checkin_edges,
        quantile_cont(minutes, [0.25, 0.5, 0.75]) OVER () AS minute_edges
    FROM measured
)
SELECT
    business_id,
    city,
    string_split(categories, ', ')[1] AS main_category,
    value AS price_range,
    checkin_count,
    minutes / 60 / 7 AS open_hours,
    CASE WHEN stars >= 4 THEN 2 WHEN stars <= 2 OR stars IS NULL THEN 0 ELSE 1 END AS rating_class,
    bins[1 + len([edge FOR edge IN checkin_edges IF edge < checkin_count])] AS checkin_bin,
    bins[1 + len([edge FOR edge IN minute_edges IF edge < minutes])] AS hours_bin
FROM edged LEFT JOIN (SELECT * FROM attribute_strings WHERE name = 'RestaurantsPriceRange2') USING (business_id)
