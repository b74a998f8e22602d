-- The runs between Unicode white space in every review.
SELECT review_id, len(regexp_extract_all(text, '[^\x09-\x0D\x{85}\p{Z}]+')) AS word_count FROM reviews
