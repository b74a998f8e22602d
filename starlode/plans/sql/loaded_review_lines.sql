-- The fields of the review lines that load, with the date in whichever form it was given.
-- uses: dump_load_validation
WITH loaded AS MATERIALIZED (
    SELECT * FROM dump_lines JOIN dump_load_validation USING (line_id, entity)
    WHERE entity = 'reviews' AND status = 'ok'
)
SELECT
    line_id,
    exported_at,
    line ->> 'review_id' AS review_id,
    line ->> 'user_id' AS user_id,
    line ->> 'business_id' AS business_id,
    (line ->> 'stars')::DOUBLE AS stars,
    (line ->> 'useful')::BIGINT AS useful,
    (line ->> 'funny')::BIGINT AS funny,
    (line ->> 'cool')::BIGINT AS cool,
    line ->> 'text' AS text,
    CASE WHEN json_type(line, '$.date') = 'VARCHAR' THEN line ->> 'date' END AS date_text,
    CASE WHEN json_type(line, '$.date') LIKE '%BIGINT' THEN epoch_ms((line ->> 'date')::BIGINT) END AS date_instant
FROM loaded
