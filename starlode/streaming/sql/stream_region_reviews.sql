-- The region's reviews once all files have arrived.
-- uses: region_businesses
SELECT reviews.* FROM reviews JOIN region_businesses USING (business_id)
