SELECT strftime(trip_date, '%Y-%m-%d') AS trip_date, cnt
FROM (SELECT trip_date, count(*)::BIGINT AS cnt FROM trips GROUP BY trip_date ORDER BY trip_date DESC LIMIT 90)
