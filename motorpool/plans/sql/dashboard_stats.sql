SELECT t.*,
       (SELECT count(DISTINCT id) FROM cars)::BIGINT AS total_cars,
       (SELECT count(DISTINCT id) FROM drivers)::BIGINT AS total_drivers,
       (SELECT count(DISTINCT id) FROM car_types)::BIGINT AS total_car_types,
       (SELECT count(*) FROM trips WHERE trip_date = DATE '2026-06-01')::BIGINT AS trips_today
FROM (SELECT count(*)::BIGINT AS total_bookings,
             count(*) FILTER (WHERE status = 'pending')::BIGINT AS pending,
             count(*) FILTER (WHERE status = 'confirmed')::BIGINT AS confirmed,
             count(*) FILTER (WHERE status = 'cancelled')::BIGINT AS cancelled,
             count(*) FILTER (WHERE status = 'completed')::BIGINT AS completed
      FROM (SELECT DISTINCT id, status FROM bookings)) t
