-- The review table once all export lines have been merged into it.
-- uses: loaded_review_lines
SELECT
    review_id, user_id, business_id, stars, useful, funny, cool, text,
    coalesce(date_text, strftime(date_instant, '%Y-%m-%d %H:%M:%S')) AS date,
    line_id
FROM loaded_review_lines
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY exported_at DESC, line_id DESC) = 1
UNION ALL
SELECT *, NULL FROM reviews WHERE review_id NOT IN (SELECT review_id FROM loaded_review_lines)
