-- The listing that stands for each room name.
-- uses: clean_rooms
SELECT * FROM clean_rooms
QUALIFY row_number() OVER (PARTITION BY site_id, room ORDER BY priority, room_seq) = 1
