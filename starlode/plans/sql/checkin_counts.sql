-- The check-in entries, valid or not, of every business.
SELECT business_id, coalesce(sum(len(string_split(nullif(date, ''), ','))), 0)::BIGINT AS checkin_count
FROM businesses LEFT JOIN checkins USING (business_id)
GROUP BY ALL
