-- The feature table of businesses that are open on all seven days.
-- uses: checkin_counts, opening_spans
WITH complete AS (
    SELECT business_id, stars, review_count, is_open, string_split(categories, ', ') AS listed
    FROM businesses
    WHERE COLUMNS(['stars', 'review_count', 'is_open', 'categories', 'hours']) IS NOT NULL
),
vocabulary AS (
    SELECT category FROM (SELECT unnest(listed) AS category FROM complete)
    GROUP BY category ORDER BY count(*) DESC, category LIMIT 50
),
weeks AS (
    SELECT business_id, map(list(day), list(round((span + IF(span <= 0, 1440, 0)) / 60, 2))) AS week
    FROM opening_spans
    GROUP BY business_id
    HAVING count(*) = 7
)
SELECT
    business_id, stars, review_count, is_open, checkin_count,
    list_sort(list_intersect(listed, (SELECT list(category) FROM vocabulary))) AS top_categories,
    week['monday'] AS mon, week['tuesday'] AS tue, week['wednesday'] AS wed, week['thursday'] AS thu,
    week['friday'] AS fri, week['saturday'] AS sat, week['sunday'] AS sun
FROM complete JOIN weeks USING (business_id) JOIN checkin_counts USING (business_id)
