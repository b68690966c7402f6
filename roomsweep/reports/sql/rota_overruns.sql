-- The shifts and weeks of the rota that do not fit at ten minutes per room.
-- uses: two_week_picks
SELECT
    site_id, shift_seq, week_no, person,
    count(*) AS picks,
    10 * picks AS needed_minutes,
    minutes AS shift_minutes,
    needed_minutes - minutes AS overrun_minutes
FROM two_week_picks
GROUP BY site_id, shift_seq, week_no, person, minutes
HAVING overrun_minutes > 0
