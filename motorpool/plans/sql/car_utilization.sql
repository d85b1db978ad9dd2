WITH b AS (
  SELECT DISTINCT id, car_id, start_date + CAST(start_time AS TIME) AS s, end_date + CAST(end_time AS TIME) AS e
  FROM bookings
  WHERE status IN ('pending', 'confirmed', 'completed')
    AND regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
w AS (SELECT CAST(d AS DATE) AS week_start FROM generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2026-06-29', INTERVAL 7 DAY) g(d))
SELECT b.car_id, w.week_start, count(*)::BIGINT AS bookings,
       sum(epoch(least(b.e, w.week_start + INTERVAL 7 DAY) - greatest(b.s, CAST(w.week_start AS TIMESTAMP)))) / 3600.0 AS booked_hours,
       sum(epoch(least(b.e, w.week_start + INTERVAL 7 DAY) - greatest(b.s, CAST(w.week_start AS TIMESTAMP)))) / 3600.0 / 168.0 AS utilization
FROM b JOIN w ON b.s < w.week_start + INTERVAL 7 DAY AND b.e > CAST(w.week_start AS TIMESTAMP)
WHERE b.s < b.e
GROUP BY b.car_id, w.week_start
