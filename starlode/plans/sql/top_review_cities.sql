-- The ten cities with the most reviews.
SELECT row_number() OVER (ORDER BY count(*) DESC, city)::INTEGER AS rank, city, count(*) AS reviews
FROM reviews JOIN businesses USING (business_id)
WHERE city IS NOT NULL
GROUP BY city
QUALIFY rank <= 10
