-- The three weekly hours with most free urgent rooms, per zone.
-- uses: clean_rooms, clean_bookings
WITH slots AS (
    SELECT day_no, day, start_hour::INTEGER AS start_hour
    FROM
        (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'))
        AS days (day_no, day),
        range(8, 18) AS hours (start_hour)
),
busy AS (
    SELECT DISTINCT site_id, room, day, start_hour, true AS is_busy
    FROM clean_bookings JOIN slots USING (day)
    WHERE start_ts::TIME < make_time(start_hour + 1, 0, 0)
        AND end_ts::TIME > make_time(start_hour, 0, 0)
),
counted AS (
    SELECT
        site_id, zone, day_no, day, start_hour,
        count(*) - count(is_busy) AS free_urgent_rooms, count(*) AS urgent_rooms
    FROM (FROM (SELECT DISTINCT site_id, zone, room FROM clean_rooms WHERE priority <= 2), slots)
    LEFT JOIN busy USING (site_id, room, day, start_hour)
    GROUP BY ALL
)
SELECT
    site_id, zone,
    row_number() OVER (
        PARTITION BY site_id, zone ORDER BY free_urgent_rooms DESC, day_no, start_hour
    )::INTEGER AS slot_rank,
    day, start_hour, free_urgent_rooms, urgent_rooms
FROM counted
QUALIFY slot_rank <= 3
