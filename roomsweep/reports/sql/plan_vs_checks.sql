-- The plan reconciled with the log, per week and room.
-- uses: one_week_picks, logged_checks
WITH picks AS (SELECT *, date_trunc('week', start_ts)::DATE AS week_start FROM one_week_picks),
compared AS (FROM logged_checks SEMI JOIN picks USING (site_id, week_start))
SELECT
    site_id, week_start, room, shift_seq,
    count(check_id) AS checks,
    CASE
        WHEN shift_seq IS NULL THEN 'unplanned'
        WHEN checks = 0 THEN 'missed'
        WHEN bool_or(checked_at >= start_ts AND checked_at < end_ts) THEN 'done_in_shift'
        ELSE 'done_that_week'
    END AS outcome
FROM picks FULL JOIN compared USING (site_id, week_start, room)
GROUP BY site_id, week_start, room, shift_seq
