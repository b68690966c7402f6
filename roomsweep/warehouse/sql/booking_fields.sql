-- The rows of raw_bookings with what can be read from their text.
-- uses: missing_markers
SELECT
    *,
    CASE day_code
        WHEN 'Mon' THEN 'Monday' WHEN 'Tue' THEN 'Tuesday' WHEN 'Weds' THEN 'Wednesday'
        WHEN 'Thu' THEN 'Thursday' WHEN 'Fri' THEN 'Friday'
    END AS day,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
        AND NOT contains(date_text, '0000')
        THEN try_strptime(date_text, ['%Y-%m-%d', '%m/%d/%Y'])::DATE
    END AS start_date,
    CASE WHEN regexp_full_match(start_text, '(0?[1-9]|1[0-2]):[0-5]\d [AaPp][Mm]')
        THEN try_strptime(upper(start_text), '%I:%M %p')::TIME
    END AS start_time,
    CASE WHEN regexp_full_match(end_text, '(0?[1-9]|1[0-2]):[0-5]\d [AaPp][Mm]')
        THEN try_strptime(upper(end_text), '%I:%M %p')::TIME
    END AS end_time,
    CASE WHEN locations NOT IN (FROM missing_markers) THEN string_split(locations, ',') END AS tokens
FROM raw_bookings
