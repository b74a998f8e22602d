-- Every user's fifth smallest distance, the one to itself included.
-- uses: user_distances
SELECT user_id, min(distance, 5)[5] AS k_distance FROM user_distances GROUP BY user_id
