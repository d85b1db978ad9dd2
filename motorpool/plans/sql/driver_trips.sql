SELECT d.id AS viewer_id, t.id AS trip_id
FROM drivers d JOIN trips t
  ON contains(lower(coalesce(t.driver_name, '')), split_part(lower(d.name), ' ', 1))
WHERE t.trip_date BETWEEN DATE '2026-05-11' AND DATE '2026-05-11' + 6
