-- Confirmed bookings, one row per booked room.
WITH raw_bookings AS (FROM class_bookings)
SELECT site_id, booking_id, room, day, start_date, start_ts, end_ts
FROM ({{booked_rooms}})
