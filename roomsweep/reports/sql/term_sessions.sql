-- Every session of every booking and room, with weekly repeats.
-- uses: timed_bookings
WITH raw_bookings AS (SELECT DISTINCT * REPLACE (last_date_text AS date_text) FROM class_bookings),
last_dates AS (SELECT booking_id, start_date AS last_date FROM ({{booking_fields}})),
repeated AS (
    SELECT *, unnest(generate_series(
        0, CASE WHEN last_date - start_date BETWEEN 0 AND 366 THEN last_date - start_date ELSE 0 END, 7
    )) AS later
    FROM timed_bookings JOIN last_dates USING (booking_id)
)
SELECT site_id, room, start_ts + to_days(later) AS start_ts, end_ts + to_days(later) AS end_ts
FROM repeated
