-- Each faulty raw row with each of its faults.
-- uses: shift_fields, listing_fields
WITH raw_bookings AS (SELECT DISTINCT * FROM class_bookings WHERE status = 'Confirmed'),
tested AS (
    SELECT 'class_bookings' AS export_name, booking_id AS row_id, site_id, unnest([
        CASE WHEN day IS NULL THEN 'bad_day' END,
        CASE WHEN start_date IS NULL THEN 'bad_date' END,
        CASE WHEN start_time IS NULL THEN 'bad_start' END,
        CASE WHEN end_time IS NULL THEN 'bad_end' END,
        CASE WHEN tokens IS NULL THEN 'no_location' END,
        CASE WHEN start_date + end_time <= start_date + start_time THEN 'no_length' END
    ]) AS reason
    FROM ({{booking_fields}})
    UNION ALL
    SELECT 'worker_shifts', shift_seq, site_id, unnest([
        CASE WHEN day IS NULL THEN 'bad_day' END,
        CASE WHEN start_ts IS NULL THEN 'bad_start' END,
        CASE WHEN end_ts IS NULL THEN 'bad_end' END,
        CASE WHEN end_ts <= start_ts THEN 'no_length' END,
        CASE WHEN person IS NULL THEN 'no_person' END
    ])
    FROM shift_fields
    UNION ALL
    SELECT 'room_listings', room_seq, site_id, unnest([
        CASE WHEN coalesce(room, '') = '' THEN 'no_name' END,
        CASE WHEN coalesce(zone, '') = '' THEN 'no_zone' END,
        CASE WHEN priority IS NULL THEN 'bad_priority' END
    ])
    FROM listing_fields
)
SELECT export_name, row_id, reason, site_id FROM tested WHERE reason IS NOT NULL
