WITH names AS (
  SELECT *, regexp_replace(trim(regexp_replace(lower(raw), '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')),
                           '^(mr\.|ms\.|khun|นาย|นาง) ', '') AS compared
  FROM (SELECT 'trip' AS side, id, driver_name AS raw, registration_plate AS plate, phone FROM trips
        UNION ALL SELECT 'driver', id, name, registration_plate, phone FROM drivers)
), candidates AS (
  SELECT t.id AS trip_id, d.id AS driver_id, coalesce(t.plate = d.plate, false) AS same_plate,
         coalesce(t.phone = d.phone, false) AS same_phone
  FROM names t JOIN names d ON t.side = 'trip' AND d.side = 'driver' AND t.compared = d.compared AND t.compared <> ''
), by_plate AS (
  SELECT * FROM candidates QUALIFY same_plate OR NOT bool_or(same_plate) OVER (PARTITION BY trip_id)
), by_phone AS (
  SELECT * FROM by_plate QUALIFY same_phone OR NOT bool_or(same_phone) OVER (PARTITION BY trip_id)
), found AS (
  SELECT trip_id, count(*) AS drivers, min(driver_id) AS driver_id FROM by_phone GROUP BY trip_id
)
SELECT t.id AS trip_id,
       CASE WHEN drivers IS NULL THEN 'unknown' WHEN drivers = 1 THEN 'linked' ELSE 'ambiguous' END AS match,
       CASE WHEN drivers = 1 THEN driver_id END AS driver_id
FROM trips t LEFT JOIN found ON found.trip_id = t.id
