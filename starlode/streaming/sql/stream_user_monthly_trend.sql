-- Every user's monthly activity once all files have arrived.
-- uses: valid_times
SELECT
    user_id,
    strftime(moment, '%Y-%m') AS month,
    count(*) AS reviews,
    avg(stars) AS avg_stars,
    sum(coalesce(useful, 0))::BIGINT AS useful_votes
FROM reviews JOIN valid_times ON written = date
GROUP BY ALL
