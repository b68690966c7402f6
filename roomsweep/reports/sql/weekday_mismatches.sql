-- The bookings and shifts whose weekday is not that of their date.
-- uses: clean_bookings, clean_shifts
SELECT * FROM (
    SELECT 'class_bookings' AS export_name, booking_id AS row_id, site_id, day, start_date FROM clean_bookings
    UNION
    SELECT 'worker_shifts', shift_seq, site_id, day, start_ts::DATE FROM clean_shifts
)
WHERE day <> dayname(start_date)
