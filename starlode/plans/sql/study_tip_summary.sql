-- The tip summaries of active users at study businesses.
-- uses: tip_summaries, study_reviews
SELECT * FROM tip_summaries
WHERE user_id IN (SELECT user_id FROM study_reviews) AND business_id IN (SELECT business_id FROM study_businesses)
