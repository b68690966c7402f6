-- The checks with a time and a room, each once.
SELECT DISTINCT
    check_id, site_id, person, checked_at, minutes_spent, issue_found,
    regexp_replace(room_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS room,
    date_trunc('week', checked_at)::DATE AS week_start
FROM room_checks
WHERE checked_at IS NOT NULL AND room <> ''
