-- The bookings that hold a room for some time, each booking and room once.
-- uses: clean_bookings
SELECT DISTINCT * FROM clean_bookings WHERE room <> '' AND start_ts < end_ts
