-- The rating shares along the levels of price, opening hours and check-ins.
-- uses: rating_shares
WITH scales(feature, levels) AS (
    VALUES
        ('price_range', ['1', '2', '3', '4']),
        ('hours_bin', ['Low', 'Medium', 'High', 'Very High']),
        ('checkin_bin', ['Low', 'Medium', 'High', 'Very High'])
)
SELECT *
FROM (SELECT feature, unnest([1, 2, 3, 4]) AS "position", unnest(levels) AS value FROM scales)
LEFT JOIN rating_shares USING (feature, value)
