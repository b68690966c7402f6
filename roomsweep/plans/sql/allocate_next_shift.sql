-- The picks of each site's first shift from Wednesday on.
-- uses: shift_lengths, midweek_replan
SELECT * FROM midweek_replan
WHERE shift_seq IN (
    SELECT min(shift_seq) FROM shift_lengths
    WHERE minutes >= 10 AND start_ts >= '2026-01-07'
    GROUP BY site_id
)
