-- The share of rooms in either plan, at four levels.
-- uses: main_listings, one_week_picks, two_week_picks
WITH names AS (
    SELECT site_id, m.zone, m.priority, one.pick_seq AS in_one, two.pick_seq AS in_two
    FROM main_listings AS m
    LEFT JOIN one_week_picks AS one USING (site_id, room)
    LEFT JOIN two_week_picks AS two USING (site_id, room)
)
SELECT
    CASE grouping(site_id, zone, priority)
        WHEN 0 THEN 'priority' WHEN 1 THEN 'zone' WHEN 3 THEN 'site' ELSE 'all'
    END AS grain,
    site_id, zone, priority,
    count(*) AS rooms,
    count(in_one) AS one_week_rooms,
    count(in_two) AS two_week_rooms,
    one_week_rooms / nullif(rooms, 0) AS one_week_share,
    two_week_rooms / nullif(rooms, 0) AS two_week_share
FROM names
GROUP BY ROLLUP (site_id, zone, priority)
HAVING rooms > 0
