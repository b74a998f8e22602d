-- The seven categories and cities least and most likely to be rated high.
-- uses: rating_shares
WITH ordered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY feature ORDER BY p_high, value) AS place,
        count(*) OVER (PARTITION BY feature) AS places
    FROM rating_shares
    WHERE feature IN ('main_category', 'city')
)
SELECT feature, side, rank::INTEGER AS rank, value, p_low, p_medium, p_high
FROM (SELECT *, unnest(['bottom', 'top']) AS side, unnest([place, places + 1 - place]) AS rank FROM ordered)
WHERE rank <= 7
