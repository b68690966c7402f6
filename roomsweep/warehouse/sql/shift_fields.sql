-- Every shift line with what can be read from its text.
-- uses: missing_markers
WITH texts AS (SELECT start_text AS text FROM worker_shifts UNION SELECT end_text FROM worker_shifts),
moments AS (
    SELECT
        text,
        try_strptime(
            CASE WHEN regexp_matches(text, '[-/]') THEN '' ELSE '2026-01-05 ' END || upper(text),
            [
                '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %I:%M %p', '%Y-%m-%d %I:%M:%S %p',
                '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %I:%M %p', '%m/%d/%Y %I:%M:%S %p'
            ]
        ) AS moment
    FROM texts
    WHERE NOT contains(text, '0000') AND regexp_full_match(
        text,
        '((\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}) )?'
        || '(([01]?\d|2[0-3])(:[0-5]\d){1,2}|(0?[1-9]|1[0-2])(:[0-5]\d){1,2} [AaPp][Mm])'
    )
)
SELECT
    site_id,
    shift_seq,
    CASE WHEN person NOT IN (FROM missing_markers) THEN person END AS person,
    CASE day_code
        WHEN 'M' THEN 'Monday' WHEN 'Tu' THEN 'Tuesday' WHEN 'W' THEN 'Wednesday'
        WHEN 'Th' THEN 'Thursday' WHEN 'F' THEN 'Friday'
    END AS day,
    starts.moment AS start_ts,
    ends.moment AS end_ts
FROM worker_shifts
LEFT JOIN moments AS starts ON starts.text = start_text
LEFT JOIN moments AS ends ON ends.text = end_text
