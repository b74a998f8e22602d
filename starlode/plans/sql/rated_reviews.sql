-- The high and low reviews that have a text.
SELECT review_id, business_id, IF(stars >= 4, 'high', 'low') AS rating
FROM reviews
WHERE (stars >= 4 OR stars <= 2) AND text IS NOT NULL
