SELECT count(*)::BIGINT AS total_bookings,
       count(*) FILTER (WHERE status = 'pending')::BIGINT AS pending,
       count(*) FILTER (WHERE status = 'confirmed')::BIGINT AS confirmed,
       count(*) FILTER (WHERE status = 'cancelled')::BIGINT AS cancelled,
       count(*) FILTER (WHERE status = 'completed')::BIGINT AS completed
FROM (SELECT DISTINCT id, status FROM bookings)
