-- uses: live_fields
SELECT * EXCLUDE (end_time, is_decoded) FROM live_fields WHERE is_decoded
