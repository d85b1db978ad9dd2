WITH l AS (SELECT DISTINCT client, ts, method, path, status_code FROM request_log),
t AS (
  SELECT client, 'auth' AS rule, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start, 20 AS lim
  FROM l WHERE method = 'POST' AND split_part(path, '?', 1) IN ('/api/login', '/api/register')
  UNION ALL
  SELECT client, 'booking', time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00'), 10
  FROM l WHERE method = 'POST' AND split_part(path, '?', 1) = '/api/bookings'
  UNION ALL
  SELECT client, 'overall', time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00'), 120
  FROM l WHERE starts_with(split_part(path, '?', 1), '/api/'))
SELECT client, rule, window_start, count(*)::BIGINT AS requests
FROM t GROUP BY client, rule, window_start, lim HAVING count(*) > lim
