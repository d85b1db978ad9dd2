SELECT DISTINCT id, car_id, car_name, car_type_id, car_type_name, car_type_icon, driver_name, user_name,
       strftime(start_date, '%Y-%m-%d') AS start_date, strftime(end_date, '%Y-%m-%d') AS end_date,
       substr(start_time, 1, 5) AS start_time, substr(end_time, 1, 5) AS end_time,
       status, pickup_location, dropoff_location, notes, days
FROM bookings
WHERE status IN ('pending', 'confirmed', 'completed')
  AND start_date <= DATE '2026-05-11' + 6 AND end_date >= DATE '2026-05-11'
