SELECT * FROM trips WHERE trip_date = DATE '2026-05-13'
