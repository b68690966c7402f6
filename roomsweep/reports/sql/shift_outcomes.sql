-- Every shift's zone, idle time and outcome.
-- uses: shift_lengths, clean_rooms, one_week_turns
WITH turns AS (
    SELECT site_id, shift_seq, zone, any_value(taken) AS taken, count(pick_seq) AS picked
    FROM one_week_turns
    GROUP BY ALL
),
unfinished AS (
    SELECT shift_seq FROM turns JOIN clean_rooms USING (site_id, zone)
    WHERE NOT list_contains(taken, room)
)
SELECT
    site_id, shift_seq,
    greatest(0, floor(minutes / 10))::BIGINT AS capacity,
    zone,
    coalesce(picked, 0) AS picks,
    greatest(0, minutes) - 10 * picks AS idle_minutes,
    CASE
        WHEN capacity = 0 THEN 'too_short'
        WHEN zone IS NULL THEN 'nothing_left'
        WHEN picks = capacity THEN 'full'
        WHEN shift_seq NOT IN (FROM unfinished) THEN 'zone_finished'
        ELSE 'rooms_busy'
    END AS outcome
FROM shift_lengths LEFT JOIN turns USING (site_id, shift_seq)
