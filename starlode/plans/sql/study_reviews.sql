-- The recent reviews of study businesses, by users who wrote at least twenty of them.
-- uses: study_businesses, valid_times
SELECT reviews.*, moment
FROM reviews JOIN valid_times ON written = date
WHERE moment >= TIMESTAMP '2019-01-01' AND business_id IN (SELECT business_id FROM study_businesses)
QUALIFY count(*) OVER (PARTITION BY user_id) >= 20
