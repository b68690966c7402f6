-- Why each room is left out of the one-week plan.
-- uses: main_listings, clean_rooms, one_week_picks, shift_outcomes, shift_room_pairs
WITH visits AS (
    SELECT DISTINCT site_id, room, shift_seq, is_free
    FROM clean_rooms
    JOIN shift_outcomes USING (site_id, zone)
    JOIN shift_room_pairs USING (site_id, shift_seq, room)
),
counted AS (
    SELECT
        site_id, room, priority,
        count(shift_seq) AS zone_visits, count(*) FILTER (is_free) AS free_visits
    FROM (FROM main_listings ANTI JOIN one_week_picks USING (site_id, room))
    LEFT JOIN visits USING (site_id, room)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN site_id NOT IN (SELECT site_id FROM shift_outcomes WHERE capacity > 0) THEN 'no_shifts'
        WHEN zone_visits = 0 THEN 'zone_never_chosen'
        WHEN free_visits = 0 THEN 'always_busy'
        ELSE 'out_of_time'
    END AS reason
FROM counted
