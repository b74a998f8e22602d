-- The tip summaries once all files have arrived.
-- uses: tip_summaries
SELECT * FROM tip_summaries
