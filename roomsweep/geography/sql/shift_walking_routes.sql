-- Each shift's walk, always on to the nearest building not yet visited.
-- uses: one_week_picks, clean_coordinates, building_distances
WITH RECURSIVE stops AS MATERIALIZED (
    SELECT site_id, shift_seq, building, count(*) AS rooms, min(pick_seq) AS first_pick
    FROM one_week_picks SEMI JOIN clean_coordinates USING (site_id, building)
    GROUP BY ALL
),
route (site_id, shift_seq, stop_no, building, rooms, leg_m, walked_m, visited) AS (
    (
        SELECT site_id, shift_seq, 1, building, rooms, 0::DOUBLE, 0::DOUBLE, [building]
        FROM stops
        QUALIFY row_number() OVER (PARTITION BY shift_seq ORDER BY first_pick) = 1
    )
    UNION ALL
    (
        SELECT
            site_id, shift_seq, stop_no + 1, other, stops.rooms, metres, walked_m + metres,
            visited || [other]
        FROM route
        JOIN building_distances USING (site_id, building)
        JOIN stops USING (site_id, shift_seq)
        WHERE stops.building = other AND NOT list_contains(visited, other)
        QUALIFY row_number() OVER (PARTITION BY shift_seq ORDER BY metres, other) = 1
    )
)
SELECT * EXCLUDE (visited) FROM route
