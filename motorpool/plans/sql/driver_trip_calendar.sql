SELECT d.id AS viewer_id, t.trip_date, count(*)::BIGINT AS cnt, min(coalesce(t.pickup_time, '')) AS first_pickup
FROM drivers d JOIN trips t
  ON contains(lower(coalesce(t.driver_name, '')), split_part(lower(d.name), ' ', 1))
GROUP BY 1, 2
