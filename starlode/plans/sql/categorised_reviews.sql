-- The reviews of businesses that have a city and categories.
SELECT reviews.*, city, string_split(categories, ', ') AS listed
FROM reviews JOIN businesses USING (business_id)
WHERE city IS NOT NULL AND categories IS NOT NULL
