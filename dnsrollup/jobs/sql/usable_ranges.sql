SELECT * FROM ip_ranges
WHERE int_startip <= int_endip AND user_type IS NOT NULL AND location_code IS NOT NULL
