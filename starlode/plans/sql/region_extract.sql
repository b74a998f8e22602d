-- The rows of the region's five outputs, counted per entity and id.
-- uses: region_businesses
WITH kept_reviews AS (SELECT * FROM reviews JOIN region_businesses USING (business_id))
SELECT entity, record_id, count(*) AS row_count
FROM (
    SELECT 'businesses' AS entity, business_id AS record_id FROM region_businesses
    UNION ALL SELECT 'reviews', review_id FROM kept_reviews
    UNION ALL SELECT 'reviewers', user_id FROM reviewers WHERE user_id IN (SELECT user_id FROM kept_reviews)
    UNION ALL SELECT 'checkins', business_id FROM checkins JOIN region_businesses USING (business_id)
    UNION ALL SELECT 'tips', business_id FROM tips JOIN region_businesses USING (business_id)
)
GROUP BY ALL
