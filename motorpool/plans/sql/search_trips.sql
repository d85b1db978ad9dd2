SELECT * FROM trips
WHERE trip_date BETWEEN DATE '2026-05-11' AND DATE '2026-05-11' + 6 AND driver_name ILIKE '%khun%'
