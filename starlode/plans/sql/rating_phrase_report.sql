-- The thirty most frequent phrases per rating and length.
-- uses: review_terms, rated_reviews
SELECT
    rating, n, term AS phrase, sum(term_count)::BIGINT AS occurrences,
    row_number() OVER (PARTITION BY rating, n ORDER BY sum(term_count) DESC, term)::INTEGER AS rank
FROM review_terms JOIN rated_reviews USING (review_id)
WHERE n <> 4
GROUP BY rating, n, term
QUALIFY rank <= 30
