-- Every version of every booking with its period of validity.
-- uses: booking_versions
SELECT
    site_id, booking_id, version_no::INTEGER AS version_no, change_id, changed_at AS valid_from,
    valid_to, is_deleted, status, day_code, date_text, start_text, end_text, locations
FROM booking_versions
