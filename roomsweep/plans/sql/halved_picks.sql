-- The picks of played_turns, with the week that halving each worker's weekday gives them.
SELECT
    *,
    ntile(2) OVER (PARTITION BY site_id, person, day ORDER BY shift_seq, pick_seq)::INTEGER AS week_no
FROM ({{played_turns}})
WHERE pick_seq IS NOT NULL
