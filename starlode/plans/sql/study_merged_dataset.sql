-- Study reviews with their business, check-in count and tip summary.
-- uses: study_reviews, study_checkins, study_tip_summary
SELECT
    review_id, user_id, business_id, r.stars, useful, text, date, name, city, categories, b.stars AS stars_biz,
    checkin_count, tip_count, avg_tip_len, last_tip_date, compliment_count
FROM study_reviews AS r
JOIN businesses AS b USING (business_id)
LEFT JOIN (
    SELECT business_id, sum(len(dates))::BIGINT AS checkin_count FROM study_checkins GROUP BY ALL
) USING (business_id)
LEFT JOIN study_tip_summary USING (user_id, business_id)
