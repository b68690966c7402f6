-- The pairs of one worker's shifts that overlap.
-- uses: shift_lengths
SELECT
    site_id, person, day,
    a.shift_seq AS shift_a,
    b.shift_seq AS shift_b,
    date_diff('second', greatest(a.start_ts, b.start_ts), least(a.end_ts, b.end_ts)) / 60
        AS overlap_minutes,
    a.start_ts = b.start_ts AND a.end_ts = b.end_ts AS same_times
FROM shift_lengths AS a
JOIN shift_lengths AS b USING (site_id, person, day)
WHERE a.minutes > 0 AND b.minutes > 0 AND a.shift_seq < b.shift_seq
    AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
