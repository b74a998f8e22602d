-- The review counts per city once all files have arrived.
SELECT city, count(*) AS reviews, count(*) FILTER (useful >= 2) AS helpful
FROM reviews JOIN businesses USING (business_id)
WHERE city IS NOT NULL
GROUP BY city
