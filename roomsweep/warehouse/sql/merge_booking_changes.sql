-- The bookings that exist after all changes.
-- uses: booking_versions
SELECT
    site_id, booking_id, status, day_code, date_text, start_text, end_text, locations,
    last_date_text, event_title, change_id AS last_change_id
FROM booking_versions
WHERE valid_to IS NULL AND NOT is_deleted
