SELECT CAST(split_part(start_time, ':', 1) AS INTEGER) AS hour, count(*)::BIGINT AS cnt
FROM (SELECT DISTINCT id, start_time FROM bookings
      WHERE start_time IS NOT NULL
        AND created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 30 DAY)
GROUP BY 1
