SELECT DISTINCT 'car_types' AS table_name, id FROM car_types
WHERE id NOT IN (SELECT car_type_id FROM cars WHERE car_type_id IS NOT NULL)
  AND id NOT IN (SELECT car_type_id FROM bookings WHERE car_type_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'cars', id FROM cars WHERE id NOT IN (SELECT car_id FROM bookings WHERE car_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'drivers', id FROM drivers WHERE id NOT IN (SELECT driver_id FROM bookings WHERE driver_id IS NOT NULL)
