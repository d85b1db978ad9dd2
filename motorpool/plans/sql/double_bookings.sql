WITH b AS (
  SELECT DISTINCT id, car_id,
         start_date + CAST(start_time AS TIME) AS s, end_date + CAST(end_time AS TIME) AS e
  FROM bookings
  WHERE status IN ('pending', 'confirmed')
    AND regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
SELECT a.car_id, a.id AS first_id, c.id AS second_id
FROM b a JOIN b c ON a.car_id = c.car_id AND a.id < c.id AND a.s < c.e AND c.s < a.e
WHERE a.s < a.e AND c.s < c.e
