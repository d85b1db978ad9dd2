SELECT CAST(date_trunc('week', start_date) AS DATE) AS week_start, count(*)::BIGINT AS cnt
FROM (SELECT DISTINCT id, start_date FROM bookings WHERE start_date >= DATE '2026-06-01' - INTERVAL 56 DAY)
GROUP BY 1
