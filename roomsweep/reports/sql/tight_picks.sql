-- The picks with a class less than ten minutes before or after their shift.
-- uses: one_week_picks, clean_bookings
WITH gaps AS (
    SELECT
        site_id, room, shift_seq, person, day,
        date_diff('second', b.end_ts, s.start_ts) / 60 AS earlier,
        date_diff('second', s.end_ts, b.start_ts) / 60 AS later
    FROM one_week_picks AS s JOIN clean_bookings AS b USING (site_id, room, day)
    WHERE b.start_ts < b.end_ts
)
SELECT
    site_id, room, shift_seq, person, day,
    min(earlier) FILTER (earlier >= 0 AND earlier < 10) AS minutes_before,
    min(later) FILTER (later >= 0 AND later < 10) AS minutes_after
FROM gaps
GROUP BY ALL
HAVING minutes_before IS NOT NULL OR minutes_after IS NOT NULL
