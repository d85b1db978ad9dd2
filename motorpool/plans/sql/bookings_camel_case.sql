SELECT DISTINCT id, car_id AS carId, car_name AS carName, car_type_icon AS carTypeIcon,
       car_type_name AS carTypeName, driver_id AS driverId, driver_name AS driverName,
       user_id AS userId, user_name AS userName, user_email AS userEmail, start_date AS startDate,
       start_time AS startTime, end_date AS endDate, end_time AS endTime, days,
       pickup_location AS pickupLocation, dropoff_location AS dropoffLocation, notes, status
FROM bookings
