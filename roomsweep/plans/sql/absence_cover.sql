-- Each worker's picks, offered one by one to the other shifts as if that worker alone were absent.
-- uses: one_week_picks, shift_capacity, shift_room_pairs
WITH RECURSIVE offers AS MATERIALIZED (
    SELECT
        site_id, room, zone, priority, shift_seq, person,
        row_number() OVER (PARTITION BY site_id, person ORDER BY priority, shift_seq, pick_seq) AS step
    FROM one_week_picks
    WHERE person IS NOT NULL
),
loads AS (SELECT shift_seq, min(zone) AS own_zone, count(*) AS picks FROM one_week_picks GROUP BY ALL),
options AS MATERIALIZED (
    SELECT o.site_id, o.person, step, zone, s.shift_seq AS helper, one_week_capacity - coalesce(picks, 0) AS spare
    FROM offers o
    JOIN shift_room_pairs p ON p.site_id = o.site_id AND p.room = o.room AND is_free
    JOIN shift_capacity s ON s.shift_seq = p.shift_seq AND s.person <> o.person
    LEFT JOIN loads l ON l.shift_seq = s.shift_seq
    WHERE coalesce(own_zone, zone) = zone
),
cases AS (
    SELECT site_id, person, 0 AS done, max(step) AS steps, []::BIGINT[] AS takers, []::VARCHAR[] AS zones
    FROM offers
    GROUP BY site_id, person
    UNION ALL
    SELECT c.site_id, c.person, done + 1, steps, list_append(takers, min(helper)), list_append(zones, min(zone))
    FROM cases c
    LEFT JOIN options o ON o.site_id = c.site_id AND o.person = c.person AND step = done + 1
        AND len(list_filter(takers, lambda taker: taker = helper)) < spare
        AND coalesce(zones[list_position(takers, helper)], zone) = zone
    WHERE done < steps
    GROUP BY c.site_id, c.person, done, steps, takers, zones
)
SELECT o.* EXCLUDE (step), s.shift_seq AS cover_shift_seq, s.person AS cover_person
FROM offers o
JOIN cases c ON c.site_id = o.site_id AND c.person = o.person AND done = steps
LEFT JOIN shift_capacity s ON s.shift_seq = takers[step]
