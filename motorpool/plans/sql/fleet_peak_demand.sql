WITH spans AS (
  SELECT DISTINCT b.id, c.car_type_id, start_date + CAST(start_time AS TIME) AS s, end_date + CAST(end_time AS TIME) AS e
  FROM bookings b JOIN cars c ON c.id = b.car_id
  WHERE b.status IN ('pending', 'confirmed', 'completed') AND start_date + CAST(start_time AS TIME) < end_date + CAST(end_time AS TIME)
), weeks AS (
  SELECT *, unnest(generate_series(date_trunc('week', s)::TIMESTAMP, e - INTERVAL 1 MICROSECOND, INTERVAL 7 DAY)) AS week
  FROM spans
), moments AS (
  SELECT DISTINCT car_type_id, week, greatest(s, week) AS moment FROM weeks
), counted AS (
  SELECT m.car_type_id, m.week, moment, count(*) AS running
  FROM moments m JOIN weeks w ON w.car_type_id = m.car_type_id AND w.week = m.week AND w.s <= moment AND moment < w.e
  GROUP BY ALL
)
SELECT car_type_id, CAST(week AS DATE) AS week_start, max(running) AS peak, arg_max(moment, (running, -epoch(moment))) AS peak_from,
       (SELECT count(DISTINCT id) FROM cars WHERE available AND cars.car_type_id = counted.car_type_id) AS available_cars
FROM counted GROUP BY car_type_id, week
