-- The readable shifts with their fractional minutes.
-- uses: clean_shifts
SELECT *, date_diff('second', start_ts, end_ts) / 60 AS minutes FROM clean_shifts
