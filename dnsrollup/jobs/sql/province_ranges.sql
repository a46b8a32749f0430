-- uses: usable_ranges, feed_provinces
SELECT location_code::VARCHAR AS province, int_startip, int_endip, user_type
FROM usable_ranges WHERE location_code::VARCHAR IN (SELECT province FROM feed_provinces)
