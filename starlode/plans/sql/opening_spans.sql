-- Closing minus opening time, in minutes, of every readable day of every business.
SELECT business_id, day, (clock[3] * 60 + clock[4]) - (clock[1] * 60 + clock[2]) AS span
FROM (
    SELECT business_id, day, regexp_extract_all(written, '[0-9]+')::DOUBLE[] AS clock
    FROM (UNPIVOT (SELECT business_id, hours.* FROM businesses) ON COLUMNS('day$') INTO NAME day VALUE written)
    WHERE regexp_full_match(written, ' *[0-9]+:[0-9]+ *- *[0-9]+:[0-9]+ *')
)
