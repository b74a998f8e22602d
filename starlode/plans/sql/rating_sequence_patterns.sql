-- The subsequences of three or four profile values found in at least five businesses of a rating.
-- uses: business_profile
WITH steps(business_id, rating, a, b, c, d) AS (
    SELECT
        business_id, CASE WHEN stars >= 4 THEN 'high' WHEN stars <= 2 THEN 'low' END,
        main_category, price_range, checkin_bin, hours_bin
    FROM business_profile JOIN businesses USING (business_id)
),
counted AS (
    SELECT
        rating,
        array_to_string(found, ' -> ') AS pattern,
        len(found)::INTEGER AS length,
        count(DISTINCT business_id) AS businesses
    FROM (
        SELECT *, unnest([[a, b, c], [a, b, d], [a, c, d], [b, c, d], [a, b, c, d]]) AS found
        FROM steps WHERE COLUMNS(*) IS NOT NULL
    )
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY rating ORDER BY businesses DESC, pattern)::INTEGER AS rank
FROM counted
WHERE businesses >= 5
