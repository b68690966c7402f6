-- The booked intervals of each room and weekday, numbered.
-- uses: clean_bookings
SELECT
    site_id, room, day,
    row_number() OVER (room_day ORDER BY start_ts NULLS LAST, end_ts NULLS LAST) AS interval_no,
    start_ts, end_ts,
    count(*) OVER room_day AS interval_count
FROM clean_bookings
WHERE room IS NOT NULL AND day IS NOT NULL
WINDOW room_day AS (PARTITION BY site_id, room, day)
