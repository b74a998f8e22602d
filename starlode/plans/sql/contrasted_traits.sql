-- The user traits by which helpful and unhelpful users are contrasted.
-- uses: user_traits
SELECT *, 6 AS max_size FROM user_traits WHERE item NOT IN ('useful', 'useful_user') AND item NOT LIKE 'compliment%'
