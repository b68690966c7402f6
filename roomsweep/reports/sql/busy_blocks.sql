-- Each room's unbroken stretches of use.
-- uses: timed_bookings
WITH intervals AS (FROM timed_bookings)
FROM ({{merged_intervals}})
