-- The booked locations that the room list lacks.
-- uses: clean_bookings, clean_rooms
SELECT
    site_id, room, count(DISTINCT booking_id) AS bookings,
    min(start_date) AS first_date, max(start_date) AS last_date
FROM clean_bookings ANTI JOIN clean_rooms USING (site_id, room)
WHERE room <> ''
GROUP BY ALL
