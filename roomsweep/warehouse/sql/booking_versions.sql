-- The exported and the edited versions of every booking, numbered.
SELECT *, row_number() OVER in_order AS version_no, lead(changed_at) OVER in_order AS valid_to
FROM (
    SELECT DISTINCT * EXCLUDE (entered_at), false AS is_deleted FROM class_bookings
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (received_at) FROM booking_changes
)
WINDOW in_order AS (PARTITION BY site_id, booking_id ORDER BY changed_at NULLS FIRST, change_id)
