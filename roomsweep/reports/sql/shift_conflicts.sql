-- The listed rooms that are blocked during each shift, in either mode.
-- uses: clean_shifts, clean_bookings, main_listings
SELECT
    site_id, shift_seq, room,
    bool_or(b.start_ts < s.end_ts AND b.end_ts > s.start_ts) AS blocked_absolute,
    bool_or(b.start_ts::TIME < s.end_ts::TIME AND b.end_ts::TIME > s.start_ts::TIME) AS blocked_weekly
FROM clean_shifts AS s
JOIN clean_bookings AS b USING (site_id, day)
JOIN main_listings USING (site_id, room)
WHERE s.end_ts > s.start_ts AND b.start_ts IS NOT NULL AND b.end_ts IS NOT NULL
GROUP BY ALL
HAVING blocked_absolute OR blocked_weekly
