-- The businesses of the default region.
SELECT business_id FROM businesses WHERE state = 'IL' OR city ILIKE '%chicago%'
