SELECT DISTINCT id, car_id, car_name, driver_name, user_id, user_name, start_date, start_time,
       end_date, end_time, days, status, created_at
FROM bookings
