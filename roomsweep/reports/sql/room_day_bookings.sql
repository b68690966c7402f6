-- The bookings of each listed room on each weekday.
-- uses: main_listings, clean_bookings
WITH room_days AS (
    SELECT site_id, room, unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday']) AS day
    FROM main_listings
),
booked AS (SELECT *, start_ts IS NOT NULL AND end_ts IS NOT NULL AS bounded FROM clean_bookings)
SELECT
    site_id, room, day,
    count(booking_id) AS bookings,
    count(*) FILTER (bounded) AS bounded_bookings,
    min(strftime(start_ts, '%H:%M')) FILTER (bounded) AS first_start,
    max(strftime(end_ts, '%H:%M')) FILTER (bounded) AS last_end
FROM room_days LEFT JOIN booked USING (site_id, room, day)
GROUP BY ALL
