SELECT DISTINCT * FROM bookings
WHERE car_id = 1 AND start_date BETWEEN DATE '2026-05-11' AND DATE '2026-05-11' + 6
