SELECT car_name, count(*)::BIGINT AS bookings, sum(days)::BIGINT AS total_days
FROM (SELECT DISTINCT id, car_name, days FROM bookings
      WHERE status IN ('confirmed', 'completed')
        AND created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 30 DAY)
GROUP BY car_name
ORDER BY bookings DESC, car_name
LIMIT 8
