SELECT DISTINCT id, user_name, car_name, start_date, start_time, status
FROM bookings WHERE id IN (SELECT id FROM status_changes)
