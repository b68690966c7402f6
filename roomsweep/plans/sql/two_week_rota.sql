-- The two-week rota as it is published.
-- uses: two_week_picks
SELECT
    site_id, shift_seq, pick_seq, person, day, shift_start, shift_end,
    room, building, zone, priority, room_type,
    row_number() OVER (
        PARTITION BY site_id ORDER BY person NULLS LAST, day, priority, building NULLS LAST, room
    ) AS line_no
FROM (SELECT * REPLACE (day || ' ' || week_no AS day) FROM two_week_picks)
