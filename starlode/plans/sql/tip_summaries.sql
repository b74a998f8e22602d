-- All tips, summarised per user and business.
-- uses: valid_times
SELECT
    user_id,
    business_id,
    count(text) AS tip_count,
    avg(length(text)) AS avg_tip_len,
    max(written) AS last_tip_date,
    sum(coalesce(compliment_count, 0))::BIGINT AS compliment_count
FROM tips LEFT JOIN valid_times ON written = date
GROUP BY ALL
