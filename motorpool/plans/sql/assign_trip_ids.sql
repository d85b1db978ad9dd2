SELECT roster_line, ((SELECT max(id) FROM trips) + row_number() OVER (ORDER BY roster_line))::BIGINT AS trip_id
FROM trip_roster
