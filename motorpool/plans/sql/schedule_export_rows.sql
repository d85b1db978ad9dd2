SELECT b.id, b.car_id, b.car_name, c.name AS car_name_full, b.car_type_id, t.name AS type_name,
       b.driver_name, b.user_name, b.start_date, b.start_time, b.end_date, b.end_time, b.status,
       b.pickup_location
FROM (SELECT DISTINCT * FROM bookings
      WHERE status IN ('pending', 'confirmed', 'completed')
        AND start_date <= DATE '2026-05-11' + 6 AND end_date >= DATE '2026-05-11') b
LEFT JOIN cars c ON c.id = b.car_id
LEFT JOIN car_types t ON t.id = b.car_type_id
