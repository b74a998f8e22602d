-- Every business's value of each of the five profile features, a missing one reading as '0'.
-- uses: business_profile
UNPIVOT (
    SELECT
        business_id,
        rating_class,
        coalesce(COLUMNS(['main_category', 'price_range', 'city', 'hours_bin', 'checkin_bin']), '0')
    FROM business_profile
) ON COLUMNS(* EXCLUDE (business_id, rating_class)) INTO NAME feature VALUE value
