-- uses: capture_fields
SELECT * EXCLUDE (outcome) FROM capture_fields WHERE outcome = 'kept'
