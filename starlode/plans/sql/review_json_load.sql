-- Review lines as typed rows; the date is in UTC.
-- uses: loaded_review_lines
SELECT
    * EXCLUDE (exported_at, date_text, date_instant, parsed),
    CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = date_text THEN parsed ELSE date_instant END AS date
FROM (SELECT *, try_strptime(date_text, '%Y-%m-%d %H:%M:%S') AS parsed FROM loaded_review_lines)
