-- The confirmed rows of raw_bookings, one per booked room.
SELECT
    *,
    regexp_replace(token, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS room,
    start_date + start_time AS start_ts,
    start_date + end_time AS end_ts
FROM (SELECT *, unnest(coalesce(tokens, [NULL])) AS token FROM ({{booking_fields}}))
WHERE status = 'Confirmed'
