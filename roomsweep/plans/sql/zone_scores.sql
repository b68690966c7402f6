-- The zones ranked by their open urgent listings.
-- uses: remaining_rooms
SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY score DESC, zone)::INTEGER AS zone_rank
FROM (
    SELECT site_id, zone, count(*) AS listings, count(*) FILTER (priority <= 2) AS score
    FROM remaining_rooms
    GROUP BY ALL
)
