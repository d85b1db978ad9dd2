SELECT DISTINCT * FROM (
SELECT 'car_types' AS table_name, id, 'not_null:id' AS rule FROM car_types WHERE id IS NULL
UNION ALL
SELECT 'car_types' AS table_name, id, 'not_null:name' AS rule FROM car_types WHERE name IS NULL
UNION ALL
SELECT 'car_types' AS table_name, id, 'not_null:icon' AS rule FROM car_types WHERE icon IS NULL
UNION ALL
SELECT 'car_types' AS table_name, id, 'not_null:created_at' AS rule FROM car_types WHERE created_at IS NULL
UNION ALL
SELECT 'car_types', id, 'max_length:name' FROM car_types WHERE length(name) > 50
UNION ALL
SELECT 'car_types', id, 'max_length:icon' FROM car_types WHERE length(icon) > 10
UNION ALL
SELECT 'car_types', id, 'unique:name' FROM car_types WHERE name IN (SELECT name FROM car_types GROUP BY name HAVING count(DISTINCT id) > 1)
UNION ALL
SELECT 'cars' AS table_name, id, 'not_null:id' AS rule FROM cars WHERE id IS NULL
UNION ALL
SELECT 'cars' AS table_name, id, 'not_null:name' AS rule FROM cars WHERE name IS NULL
UNION ALL
SELECT 'cars' AS table_name, id, 'not_null:car_type_id' AS rule FROM cars WHERE car_type_id IS NULL
UNION ALL
SELECT 'cars' AS table_name, id, 'not_null:seats' AS rule FROM cars WHERE seats IS NULL
UNION ALL
SELECT 'cars' AS table_name, id, 'not_null:available' AS rule FROM cars WHERE available IS NULL
UNION ALL
SELECT 'cars' AS table_name, id, 'not_null:created_at' AS rule FROM cars WHERE created_at IS NULL
UNION ALL
SELECT 'cars' AS table_name, id, 'not_null:updated_at' AS rule FROM cars WHERE updated_at IS NULL
UNION ALL
SELECT 'cars', id, 'max_length:name' FROM cars WHERE length(name) > 100
UNION ALL
SELECT 'cars', id, 'max_length:registration_plate' FROM cars WHERE length(registration_plate) > 60
UNION ALL
SELECT 'cars', id, 'range:seats' FROM cars WHERE seats NOT BETWEEN 1 AND 32767
UNION ALL
SELECT 'drivers' AS table_name, id, 'not_null:id' AS rule FROM drivers WHERE id IS NULL
UNION ALL
SELECT 'drivers' AS table_name, id, 'not_null:name' AS rule FROM drivers WHERE name IS NULL
UNION ALL
SELECT 'drivers' AS table_name, id, 'not_null:phone' AS rule FROM drivers WHERE phone IS NULL
UNION ALL
SELECT 'drivers' AS table_name, id, 'not_null:available' AS rule FROM drivers WHERE available IS NULL
UNION ALL
SELECT 'drivers' AS table_name, id, 'not_null:created_at' AS rule FROM drivers WHERE created_at IS NULL
UNION ALL
SELECT 'drivers' AS table_name, id, 'not_null:updated_at' AS rule FROM drivers WHERE updated_at IS NULL
UNION ALL
SELECT 'drivers', id, 'max_length:name' FROM drivers WHERE length(name) > 100
UNION ALL
SELECT 'drivers', id, 'max_length:phone' FROM drivers WHERE length(phone) > 20
UNION ALL
SELECT 'drivers', id, 'max_length:license' FROM drivers WHERE length(license) > 20
UNION ALL
SELECT 'drivers', id, 'max_length:registration_plate' FROM drivers WHERE length(registration_plate) > 60
UNION ALL
SELECT 'users' AS table_name, id, 'not_null:id' AS rule FROM users WHERE id IS NULL
UNION ALL
SELECT 'users' AS table_name, id, 'not_null:name' AS rule FROM users WHERE name IS NULL
UNION ALL
SELECT 'users' AS table_name, id, 'not_null:email' AS rule FROM users WHERE email IS NULL
UNION ALL
SELECT 'users' AS table_name, id, 'not_null:role' AS rule FROM users WHERE role IS NULL
UNION ALL
SELECT 'users' AS table_name, id, 'not_null:created_at' AS rule FROM users WHERE created_at IS NULL
UNION ALL
SELECT 'users', id, 'max_length:name' FROM users WHERE length(name) > 100
UNION ALL
SELECT 'users', id, 'max_length:email' FROM users WHERE length(email) > 150
UNION ALL
SELECT 'users', id, 'max_length:phone' FROM users WHERE length(phone) > 20
UNION ALL
SELECT 'users', id, 'max_length:role' FROM users WHERE length(role) > 10
UNION ALL
SELECT 'users', id, 'enum:role' FROM users WHERE role NOT IN ('user', 'admin')
UNION ALL
SELECT 'users', id, 'unique:email' FROM users WHERE email IN (SELECT email FROM users GROUP BY email HAVING count(DISTINCT id) > 1)
UNION ALL
SELECT 'bookings' AS table_name, id, 'not_null:id' AS rule FROM bookings WHERE id IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id, 'not_null:car_id' AS rule FROM bookings WHERE car_id IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id, 'not_null:car_name' AS rule FROM bookings WHERE car_name IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id, 'not_null:user_id' AS rule FROM bookings WHERE user_id IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id, 'not_null:user_name' AS rule FROM bookings WHERE user_name IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id, 'not_null:user_email' AS rule FROM bookings WHERE user_email IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id, 'not_null:start_date' AS rule FROM bookings WHERE start_date IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id, 'not_null:start_time' AS rule FROM bookings WHERE start_time IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id, 'not_null:end_date' AS rule FROM bookings WHERE end_date IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id, 'not_null:end_time' AS rule FROM bookings WHERE end_time IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id, 'not_null:days' AS rule FROM bookings WHERE days IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id, 'not_null:pickup_location' AS rule FROM bookings WHERE pickup_location IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id, 'not_null:dropoff_location' AS rule FROM bookings WHERE dropoff_location IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id, 'not_null:status' AS rule FROM bookings WHERE status IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id, 'not_null:created_at' AS rule FROM bookings WHERE created_at IS NULL
UNION ALL
SELECT 'bookings' AS table_name, id, 'not_null:updated_at' AS rule FROM bookings WHERE updated_at IS NULL
UNION ALL
SELECT 'bookings', id, 'max_length:car_name' FROM bookings WHERE length(car_name) > 100
UNION ALL
SELECT 'bookings', id, 'max_length:car_type_name' FROM bookings WHERE length(car_type_name) > 50
UNION ALL
SELECT 'bookings', id, 'max_length:car_type_icon' FROM bookings WHERE length(car_type_icon) > 10
UNION ALL
SELECT 'bookings', id, 'max_length:driver_name' FROM bookings WHERE length(driver_name) > 100
UNION ALL
SELECT 'bookings', id, 'max_length:user_name' FROM bookings WHERE length(user_name) > 100
UNION ALL
SELECT 'bookings', id, 'max_length:user_email' FROM bookings WHERE length(user_email) > 150
UNION ALL
SELECT 'bookings', id, 'max_length:status' FROM bookings WHERE length(status) > 20
UNION ALL
SELECT 'bookings', id, 'range:days' FROM bookings WHERE days NOT BETWEEN 1 AND 32767
UNION ALL
SELECT 'bookings', id, 'enum:status' FROM bookings WHERE status NOT IN ('pending', 'confirmed', 'cancelled', 'completed')
UNION ALL
SELECT 'trips' AS table_name, id, 'not_null:id' AS rule FROM trips WHERE id IS NULL
UNION ALL
SELECT 'trips' AS table_name, id, 'not_null:trip_date' AS rule FROM trips WHERE trip_date IS NULL
UNION ALL
SELECT 'trips' AS table_name, id, 'not_null:car_type_label' AS rule FROM trips WHERE car_type_label IS NULL
UNION ALL
SELECT 'trips' AS table_name, id, 'not_null:passenger_name' AS rule FROM trips WHERE passenger_name IS NULL
UNION ALL
SELECT 'trips' AS table_name, id, 'not_null:pickup_location' AS rule FROM trips WHERE pickup_location IS NULL
UNION ALL
SELECT 'trips' AS table_name, id, 'not_null:dropoff_location' AS rule FROM trips WHERE dropoff_location IS NULL
UNION ALL
SELECT 'trips' AS table_name, id, 'not_null:status' AS rule FROM trips WHERE status IS NULL
UNION ALL
SELECT 'trips' AS table_name, id, 'not_null:created_at' AS rule FROM trips WHERE created_at IS NULL
UNION ALL
SELECT 'trips' AS table_name, id, 'not_null:updated_at' AS rule FROM trips WHERE updated_at IS NULL
UNION ALL
SELECT 'trips', id, 'max_length:car_type_label' FROM trips WHERE length(car_type_label) > 100
UNION ALL
SELECT 'trips', id, 'max_length:driver_name' FROM trips WHERE length(driver_name) > 100
UNION ALL
SELECT 'trips', id, 'max_length:registration_plate' FROM trips WHERE length(registration_plate) > 60
UNION ALL
SELECT 'trips', id, 'max_length:phone' FROM trips WHERE length(phone) > 20
UNION ALL
SELECT 'trips', id, 'max_length:passenger_name' FROM trips WHERE length(passenger_name) > 200
UNION ALL
SELECT 'trips', id, 'max_length:pickup_time' FROM trips WHERE length(pickup_time) > 20
UNION ALL
SELECT 'trips', id, 'max_length:status' FROM trips WHERE length(status) > 20
UNION ALL
SELECT 'trips', id, 'enum:status' FROM trips WHERE status NOT IN ('scheduled', 'completed', 'cancelled')
UNION ALL
SELECT 'bookings', id, 'date_order:end_date' FROM bookings WHERE end_date < start_date
UNION ALL
SELECT 'cars', id, 'foreign_key:car_type_id' FROM cars WHERE car_type_id IS NOT NULL AND car_type_id NOT IN (SELECT id FROM car_types)
UNION ALL
SELECT 'bookings', id, 'foreign_key:car_id' FROM bookings WHERE car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM cars)
UNION ALL
SELECT 'bookings', id, 'foreign_key:car_type_id' FROM bookings WHERE car_type_id IS NOT NULL AND car_type_id NOT IN (SELECT id FROM car_types)
UNION ALL
SELECT 'bookings', id, 'foreign_key:driver_id' FROM bookings WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT id FROM drivers)
UNION ALL
SELECT 'bookings', id, 'foreign_key:user_id' FROM bookings WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
)
