SELECT d.id AS viewer_id, t.id AS trip_id,
       CAST(row_number() OVER (PARTITION BY d.id ORDER BY coalesce(t.pickup_time, ''), t.id) AS INTEGER) AS agenda_rank,
       t.pickup_time
FROM drivers d JOIN trips t
  ON contains(lower(coalesce(t.driver_name, '')), split_part(lower(d.name), ' ', 1))
WHERE t.trip_date = DATE '2026-05-13'
