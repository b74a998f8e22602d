-- The reviewing habits of every user.
-- uses: valid_times
WITH dated AS (SELECT *, date_trunc('month', moment) AS month FROM reviews LEFT JOIN valid_times ON written = date),
months AS (SELECT user_id, month, count(*) AS written FROM dated WHERE month IS NOT NULL GROUP BY ALL)
SELECT
    user_id,
    count(*) AS reviews,
    avg(stars) AS avg_stars,
    var_samp(stars) AS star_variance,
    count(DISTINCT business_id) AS unique_businesses,
    count(DISTINCT year(month)) AS active_years,
    count(DISTINCT month) AS active_months,
    (SELECT stddev_samp(months.written) FROM months WHERE months.user_id = dated.user_id) AS month_std,
    (SELECT count(tips.text) FROM tips WHERE tips.user_id = dated.user_id) AS tip_count
FROM dated
GROUP BY user_id
