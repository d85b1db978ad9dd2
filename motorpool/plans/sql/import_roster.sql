WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(trip_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(trip_date, '%Y-%m-%d') AS DATE) END AS d
  FROM trip_roster),
ok AS (SELECT * FROM p WHERE d IS NOT NULL AND coalesce(passenger_name, '') <> ''
       AND coalesce(pickup_location, '') <> '' AND coalesce(dropoff_location, '') <> '')
SELECT ((SELECT max(id) FROM trips) + row_number() OVER (ORDER BY roster_line))::BIGINT AS id, roster_line,
       d AS trip_date, coalesce(car_type_label, '') AS car_type_label, coalesce(driver_name, '') AS driver_name,
       coalesce(registration_plate, '') AS registration_plate, coalesce(phone, '') AS phone, passenger_name,
       pickup_location, dropoff_location, coalesce(pickup_time, '') AS pickup_time, coalesce(remarks, '') AS remarks,
       'scheduled' AS status, TIMESTAMPTZ '2026-06-01 00:00:00+00' AS created_at,
       TIMESTAMPTZ '2026-06-01 00:00:00+00' AS updated_at
FROM ok
