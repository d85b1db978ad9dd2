WITH r AS (SELECT DISTINCT ON (request_id) * FROM booking_requests),
p AS (
  SELECT *,
         (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END)
         + (CASE WHEN regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
              THEN CAST(start_time || CASE WHEN length(start_time) = 5 THEN ':00' ELSE '' END AS TIME) END) AS r_start,
         (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END)
         + (CASE WHEN regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
              THEN CAST(end_time || CASE WHEN length(end_time) = 5 THEN ':00' ELSE '' END AS TIME) END) AS r_end
  FROM r),
q AS (
  SELECT request_id, car_id, r_start, r_end FROM p
  WHERE r_end > r_start AND pickup_location <> '' AND driver_id <> 0 AND car_id <> 0
    AND car_id IN (SELECT c.id FROM cars c JOIN car_types t ON t.id = c.car_type_id)
    AND user_id IN (SELECT id FROM users)),
b AS (
  SELECT DISTINCT id, car_id,
         start_date + CAST(start_time AS TIME) AS b_start, end_date + CAST(end_time AS TIME) AS b_end
  FROM bookings
  WHERE status IN ('pending', 'confirmed')
    AND regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
taken AS (
  SELECT * FROM q WHERE EXISTS (SELECT 1 FROM b WHERE b.car_id = q.car_id AND b.b_start < q.r_end AND q.r_start < b.b_end)),
-- The car can only become free when some booking of it ends.
ends AS (
  SELECT t.request_id, t.car_id, e.b_end AS free_from, e.b_end + (t.r_end - t.r_start) AS free_until
  FROM taken t JOIN b e ON e.car_id = t.car_id AND e.b_end > t.r_start)
SELECT request_id, min(free_from) AS free_from, min(free_until) AS free_until FROM ends
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.car_id = ends.car_id AND b.b_start < ends.free_until AND ends.free_from < b.b_end)
GROUP BY request_id
