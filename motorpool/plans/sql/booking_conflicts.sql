WITH r AS (SELECT DISTINCT ON (request_id) * FROM booking_requests),
p AS (
  SELECT request_id, car_id,
         (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END)
         + (CASE WHEN regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
              THEN CAST(start_time || CASE WHEN length(start_time) = 5 THEN ':00' ELSE '' END AS TIME) END) AS r_start,
         (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END)
         + (CASE WHEN regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
              THEN CAST(end_time || CASE WHEN length(end_time) = 5 THEN ':00' ELSE '' END AS TIME) END) AS r_end
  FROM r),
q AS (SELECT * FROM p WHERE car_id IS NOT NULL AND r_start IS NOT NULL AND r_end IS NOT NULL AND r_end > r_start),
b AS (
  SELECT DISTINCT id, car_id,
         start_date + CAST(start_time AS TIME) AS b_start, end_date + CAST(end_time AS TIME) AS b_end
  FROM bookings
  WHERE status IN ('pending', 'confirmed')
    AND regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
SELECT q.request_id, b.id AS booking_id, q.car_id
FROM q JOIN b ON b.car_id = q.car_id AND b.b_start < q.r_end AND q.r_start < b.b_end
