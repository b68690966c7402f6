-- The picks that a class would block if its location were spelt as listed.
-- uses: clean_bookings, location_name_matches, one_week_picks
SELECT s.site_id, s.room, shift_seq, person, s.day, b.room AS booked_as, count(DISTINCT booking_id) AS bookings
FROM (FROM clean_bookings JOIN location_name_matches USING (site_id, room) WHERE candidates = 1) AS b
JOIN one_week_picks AS s ON s.site_id = b.site_id AND s.room = b.suggested_room AND s.day = b.day
WHERE b.start_ts < s.end_ts AND b.end_ts > s.start_ts
GROUP BY ALL
