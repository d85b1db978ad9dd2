SELECT status, count(*)::BIGINT AS cnt
FROM (SELECT DISTINCT id, status FROM bookings
      WHERE created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 30 DAY)
GROUP BY status
