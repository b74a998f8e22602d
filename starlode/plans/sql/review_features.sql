-- The labelled feature table of reviews.
-- uses: top_review_categories, valid_times, checkin_counts, tip_summaries, review_word_counts
WITH dated AS (
    SELECT
        *,
        min(moment) OVER (PARTITION BY user_id) AS earliest,
        count(*) OVER (PARTITION BY user_id, date_trunc('month', moment)) AS month_reviews
    FROM categorised_reviews JOIN valid_times ON written = date
),
rhythm AS (
    SELECT user_id, stddev_samp(month_reviews) AS month_std
    FROM (SELECT DISTINCT user_id, date_trunc('month', moment), month_reviews FROM dated)
    GROUP BY user_id
),
authors AS (
    SELECT
        reviewers.*,
        moment AS joined,
        string_split(replace(',' || replace(coalesce(elite, ''), ' ', '') || ',', ',20,20,', ',2020,'), ',') AS years
    FROM reviewers JOIN valid_times ON written = member_since
),
complete_authors AS (SELECT * FROM authors WHERE COLUMNS(* EXCLUDE (elite)) IS NOT NULL),
complete_reviews AS (SELECT * FROM dated WHERE COLUMNS(*) IS NOT NULL)
SELECT
    review_id, user_id, business_id, city,
    list_sort(list_intersect(listed, (SELECT list(category) FROM top_review_categories WHERE rank <= 50)))
        AS top_categories,
    stars, r.useful, r.funny, r.cool, word_count, review_count,
    a.useful AS useful_user, a.funny AS funny_user, a.cool AS cool_user, fans, average_stars,
    compliment_hot, compliment_more, compliment_note, compliment_plain,
    compliment_cool, compliment_funny, compliment_writer, compliment_photos,
    len(list_distinct([y FOR y IN years IF regexp_full_match(y, '[0-9]{4}')])) AS elite_years,
    CASE WHEN friends = '' THEN 0 ELSE len(string_split(friends, ', ')) END AS friend_count,
    round_even((epoch(moment) - epoch(joined)) / (365 * 864), 0) / 100 AS account_years,
    floor((epoch(moment) - epoch(earliest)) / 86400)::BIGINT AS days_since_first,
    date_diff('day', DATE '2019-01-01', moment::DATE) AS days_since_start,
    month_reviews, month_std, checkin_count,
    coalesce(tip_count, 0) AS tip_count,
    (r.useful >= 2)::INTEGER AS label
FROM complete_reviews AS r
JOIN complete_authors AS a USING (user_id)
JOIN rhythm USING (user_id)
JOIN review_word_counts USING (review_id)
JOIN checkin_counts USING (business_id)
LEFT JOIN tip_summaries USING (user_id, business_id)
WHERE month_std IS NOT NULL
