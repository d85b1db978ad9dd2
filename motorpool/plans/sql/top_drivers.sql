SELECT driver_name, count(*)::BIGINT AS trips
FROM (SELECT DISTINCT id, driver_name FROM bookings
      WHERE status IN ('confirmed', 'completed') AND driver_name IS NOT NULL
        AND created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 30 DAY)
GROUP BY driver_name
ORDER BY trips DESC, driver_name
LIMIT 8
