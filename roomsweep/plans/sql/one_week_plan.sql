-- The one-week plan as it is published.
-- uses: one_week_picks
SELECT
    site_id, shift_seq, pick_seq, person, day, shift_start, shift_end,
    room, building, zone, priority, room_type
FROM one_week_picks
