-- The hundred categories that reviews mention most.
-- uses: categorised_reviews
SELECT
    row_number() OVER (ORDER BY count(*) DESC, category)::INTEGER AS rank,
    category,
    count(*) AS mentions,
    count(DISTINCT review_id) AS reviews,
    count(DISTINCT business_id) AS businesses
FROM (SELECT review_id, business_id, unnest(listed) AS category FROM categorised_reviews)
GROUP BY category
QUALIFY rank <= 100
