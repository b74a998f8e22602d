-- The saved reviews of the study set.
-- uses: study_reviews
SELECT * EXCLUDE (date, moment), epoch_ms(moment) AS date_ms FROM study_reviews
