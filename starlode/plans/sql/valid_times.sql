-- Every text in a time column that is a real time written exactly as yyyy-MM-dd HH:mm:ss.
SELECT written, try_strptime(written, '%Y-%m-%d %H:%M:%S') AS moment
FROM (
    SELECT date AS written FROM reviews
    UNION SELECT date FROM tips
    UNION SELECT member_since FROM reviewers
    UNION SELECT unnest(string_split(date, ', ')) FROM checkins
)
WHERE strftime(try_strptime(written, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = written
