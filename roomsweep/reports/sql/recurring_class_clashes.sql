-- The picks that a class would block if it came every week.
-- uses: one_week_picks, clean_bookings
SELECT
    site_id, room, shift_seq, person, day,
    count(DISTINCT booking_id) AS bookings, min(start_date) AS first_date
FROM one_week_picks AS s
JOIN clean_bookings AS b USING (site_id, room, day)
WHERE b.start_ts::TIME < s.end_ts::TIME AND b.end_ts::TIME > s.start_ts::TIME
GROUP BY ALL
