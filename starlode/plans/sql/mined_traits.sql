-- The user traits that itemsets and rules are mined from.
-- uses: user_traits
SELECT *, 6 AS max_size FROM user_traits
WHERE item NOT IN ('useful', 'elite_years', 'days_since_first', 'days_since_start', 'checkin_count')
