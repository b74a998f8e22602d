-- The status of every export line.
WITH checks(entity, ids, reals, integers) AS (
    VALUES
        ('businesses', ['business_id'], ['stars'], ['review_count', 'is_open']),
        ('reviewers', ['user_id'], ['average_stars'],
            ['review_count', 'useful', 'funny', 'cool', 'fans', 'compliment_hot', 'compliment_more',
             'compliment_note', 'compliment_plain', 'compliment_cool', 'compliment_funny',
             'compliment_writer', 'compliment_photos']),
        ('reviews', ['review_id', 'user_id', 'business_id'], ['stars'], ['useful', 'funny', 'cool']),
        ('checkins', ['business_id'], [], []),
        ('tips', ['user_id', 'business_id'], [], ['compliment_count'])
),
objects AS (
    SELECT line_id, entity, CASE WHEN json_valid(line) THEN line END AS parsed FROM dump_lines
),
fields AS (
    SELECT *, coalesce(json_type(parsed, '$.' || field), 'NULL') AS kind, parsed ->> field AS content
    FROM (SELECT *, unnest(ids || reals || integers) AS field FROM objects JOIN checks USING (entity))
),
faults AS (
    SELECT
        line_id,
        bool_or(field IN ids AND kind = 'NULL') AS missing_id,
        bool_or(field IN reals AND kind NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) AS bad_real,
        bool_or(field IN integers AND kind <> 'NULL' AND (
            kind NOT IN ('BIGINT', 'UBIGINT')
            OR try_cast(content AS BIGINT) IS NULL
            OR (field = 'is_open' AND try_cast(content AS INTEGER) IS NULL)
        )) AS bad_integer
    FROM fields
    GROUP BY line_id
)
SELECT
    line_id,
    entity,
    CASE
        WHEN missing_id IS NULL THEN 'unknown_entity'
        WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN missing_id THEN 'missing_id'
        WHEN bad_real OR bad_integer THEN 'bad_number'
        ELSE 'ok'
    END AS status
FROM objects LEFT JOIN faults USING (line_id)
