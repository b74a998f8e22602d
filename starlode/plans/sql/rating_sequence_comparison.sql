-- The ten leading sequences of high-rated businesses and their counts among low-rated ones.
-- uses: rating_sequence_patterns
SELECT high.rank, high.pattern, high.businesses AS high_count, coalesce(low.businesses, 0) AS low_count
FROM rating_sequence_patterns AS high
LEFT JOIN rating_sequence_patterns AS low ON low.pattern = high.pattern AND low.rating = 'low'
WHERE high.rating = 'high' AND high.rank <= 10
