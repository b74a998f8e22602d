-- How often each run of one to five tokens occurs in each review, after stop words are removed.
WITH tokens AS (
    SELECT review_id, unnest(words) AS token, generate_subscripts(words, 1) AS place
    FROM (SELECT review_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS words FROM reviews)
),
runs AS (
    SELECT review_id, list(token) OVER (PARTITION BY review_id ORDER BY place ROWS 4 PRECEDING) AS run
    FROM tokens
    WHERE token NOT IN (SELECT word FROM stop_words)
)
SELECT review_id, n, array_to_string(run[-n:], ' ') AS term, count(*) AS term_count
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS n FROM runs)
WHERE n <= len(run)
GROUP BY ALL
