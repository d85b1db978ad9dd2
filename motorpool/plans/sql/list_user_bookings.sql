SELECT DISTINCT * FROM bookings WHERE user_id = 1
