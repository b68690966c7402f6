-- Greedy allocation, one turn per step of the recursion. Around it must be defined:
--   turns: shifts with a capacity, a plan (each starts with all rooms) and a turn_order;
--   listings and timetable: cleaned rooms and bookings;
--   rules: a list of any of 'weekly', 'by_location', 'fallback', 'slots' and 'repeat'.
-- Gives one row per pick, and one with null pick_seq per turn without any.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (PARTITION BY site_id, plan ORDER BY turn_order) AS turn,
        count(*) OVER (PARTITION BY site_id, plan) AS turn_count
    FROM turns
),
queued AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY
        priority,
        CASE WHEN 'by_location' IN (FROM rules) THEN building END NULLS LAST,
        CASE WHEN 'by_location' IN (FROM rules) THEN room END,
        room_seq
    ) AS place
    FROM listings
),
blocked AS MATERIALIZED (
    SELECT DISTINCT site_id, plan, turn, room, true AS is_busy
    FROM numbered AS s
    JOIN timetable AS b USING (site_id, day)
    WHERE CASE WHEN 'weekly' IN (FROM rules)
        THEN b.start_ts::TIME < s.end_ts::TIME AND b.end_ts::TIME > s.start_ts::TIME
        ELSE b.start_ts < s.end_ts AND b.end_ts > s.start_ts
    END
),
state (site_id, plan, step, idle, last_shift, zone, picks, taken) AS (
    SELECT DISTINCT site_id, plan, 0, 0, NULL::BIGINT, NULL::TEXT, []::BIGINT[], []::TEXT[]
    FROM numbered
    UNION ALL
    (
        WITH next_turn AS (
            SELECT
                site_id, plan, step, idle, taken, turn, shift_seq, capacity, zone AS last_zone,
                'slots' IN (FROM rules) AND shift_seq = last_shift AS stays
            FROM state JOIN numbered USING (site_id, plan)
            WHERE turn = step % turn_count + 1
                AND CASE WHEN 'repeat' IN (FROM rules) THEN idle ELSE step END < turn_count
        ),
        remaining AS (
            SELECT site_id, plan, zone, room, priority, place, is_busy IS NULL AS is_free
            FROM (SELECT site_id, plan, turn FROM next_turn)
            JOIN queued USING (site_id)
            ANTI JOIN (
                SELECT site_id, plan, unnest(taken) AS room FROM next_turn
            ) USING (site_id, plan, room)
            LEFT JOIN blocked USING (site_id, plan, turn, room)
        ),
        best AS (
            SELECT site_id, plan, first(zone ORDER BY score DESC, zone) AS best_zone
            FROM (
                SELECT
                    site_id, plan, zone,
                    count(*) FILTER (priority <= 2) AS score, bool_or(is_free) AS has_free
                FROM remaining
                GROUP BY ALL
            )
            WHERE has_free OR 'fallback' NOT IN (FROM rules)
            GROUP BY ALL
        ),
        sent AS (
            SELECT *, CASE WHEN stays THEN last_zone ELSE best_zone END AS zone
            FROM next_turn LEFT JOIN best USING (site_id, plan)
        ),
        offered AS (
            SELECT
                site_id, plan,
                list(place ORDER BY place) AS places, list(room ORDER BY place) AS rooms
            FROM (
                SELECT site_id, plan, room, min(place) AS place
                FROM remaining JOIN sent USING (site_id, plan, zone)
                WHERE is_free
                GROUP BY ALL
            )
            GROUP BY ALL
        )
        SELECT
            site_id, plan, step + 1, CASE WHEN places IS NULL THEN idle + 1 ELSE 0 END, shift_seq,
            zone, coalesce(places[:capacity], []), taken || coalesce(rooms[:capacity], [])
        FROM sent LEFT JOIN offered USING (site_id, plan)
    )
),
picked AS (
    SELECT site_id, plan, step, unnest(picks) AS place, generate_subscripts(picks, 1) AS pick_seq
    FROM state
)
SELECT
    numbered.*,
    ((step - 1) // turn_count + 1)::INTEGER AS lap,
    pick_seq::INTEGER AS pick_seq,
    strftime(start_ts, '%H:%M') AS shift_start,
    strftime(end_ts, '%H:%M') AS shift_end,
    room, building, state.zone, priority, room_type, taken
FROM state
JOIN numbered USING (site_id, plan)
LEFT JOIN picked USING (site_id, plan, step)
LEFT JOIN queued USING (site_id, place)
WHERE step > 0 AND turn = (step - 1) % turn_count + 1
