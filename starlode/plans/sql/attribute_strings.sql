-- The string attributes of every business whose attribute text is an object, perhaps single-quoted.
WITH objects AS MATERIALIZED (
    SELECT
        business_id,
        coalesce(try_cast(attributes AS JSON), try_cast(replace(attributes, '''', '"') AS JSON)) AS parsed
    FROM businesses
)
SELECT business_id, entry.key AS name, entry.value ->> '$' AS value
FROM objects, json_each(parsed) AS entry
WHERE json_type(parsed) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY business_id, entry.key ORDER BY entry.id DESC) = 1
    AND entry.type = 'VARCHAR'
