-- The shift lines with a readable weekday, start and end.
-- uses: shift_fields
SELECT * FROM shift_fields WHERE day IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
