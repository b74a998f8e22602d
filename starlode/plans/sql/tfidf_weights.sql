-- Every review's unit-length TF-IDF vector over the pruned vocabulary.
-- uses: tfidf_vocabulary
SELECT
    review_id, term, term_count,
    term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY review_id)) AS weight
FROM review_terms JOIN tfidf_vocabulary USING (term)
