-- The pairs of bookings that hold a listed room at once.
-- uses: timed_bookings, main_listings
SELECT
    site_id, room,
    a.booking_id AS booking_a,
    b.booking_id AS booking_b,
    greatest(a.start_ts, b.start_ts) AS overlap_start,
    date_diff('minute', overlap_start, least(a.end_ts, b.end_ts))::INTEGER AS overlap_minutes
FROM main_listings
JOIN timed_bookings AS a USING (site_id, room)
JOIN timed_bookings AS b USING (site_id, room)
WHERE a.booking_id < b.booking_id AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
