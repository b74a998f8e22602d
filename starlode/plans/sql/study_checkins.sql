-- The check-in lists of study businesses, trimmed to valid visits from the start date on.
-- uses: study_businesses
SELECT
    business_id,
    [
        visit FOR visit IN string_split(coalesce(date, ''), ', ')
        IF visit >= '2019-01-01'
            AND strftime(try_strptime(visit, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = visit
    ] AS dates
FROM checkins JOIN study_businesses USING (business_id)
