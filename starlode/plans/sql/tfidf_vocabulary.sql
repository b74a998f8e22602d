-- The 5,000 most frequent n-grams of up to four words found in 1% to 90% of the reviews.
-- uses: review_terms
WITH corpus AS (SELECT count(*) AS size FROM reviews),
kept AS (
    SELECT term, sum(term_count)::BIGINT AS occurrences, count(*) AS documents, size
    FROM review_terms, corpus
    WHERE n <= 4
    GROUP BY term, size
    HAVING 100 * count(*) BETWEEN size AND 90 * size
    ORDER BY occurrences DESC, term
    LIMIT 5000
)
SELECT
    term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, occurrences, documents,
    ln((1 + size) / (1 + documents)) + 1 AS idf
FROM kept
