-- Review volume, authors, stars and helpfulness per city and month.
-- uses: valid_times
WITH months AS (
    SELECT
        city,
        date_trunc('month', moment) AS first_day,
        count(*) AS reviews,
        count(DISTINCT user_id) AS reviewers,
        avg(reviews.stars) AS avg_stars,
        avg((useful >= 2)::INTEGER) AS helpful_share
    FROM reviews JOIN businesses USING (business_id) JOIN valid_times ON written = date
    WHERE city IS NOT NULL
    GROUP BY ALL
)
SELECT
    now.city, strftime(now.first_day, '%Y-%m') AS month, now.reviews, now.reviewers, now.avg_stars,
    now.helpful_share, now.reviews - coalesce(earlier.reviews, 0) AS review_change
FROM months AS now
LEFT JOIN months AS earlier ON earlier.city = now.city AND earlier.first_day = now.first_day - INTERVAL 1 MONTH
