-- The minutes and capacities of each usable shift.
-- uses: shift_lengths
SELECT
    site_id, shift_seq, person, day,
    week(start_ts)::INTEGER AS iso_week,
    strftime(start_ts, '%H:%M') AS shift_start,
    strftime(end_ts, '%H:%M') AS shift_end,
    minutes AS usable_minutes,
    floor(minutes / 10)::BIGINT AS one_week_capacity,
    floor(minutes / 5)::BIGINT AS two_week_capacity
FROM shift_lengths
WHERE minutes > 0
