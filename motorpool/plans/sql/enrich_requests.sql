SELECT r.request_id, r.car_id, c.name AS car_name, t.id AS car_type_id, t.name AS car_type_name,
       t.icon AS car_type_icon, d.id AS driver_id, d.name AS driver_name, r.user_id,
       u.name AS user_name, u.email AS user_email, r.pickup_location,
       CASE WHEN coalesce(r.dropoff_location, '') = '' THEN r.pickup_location ELSE r.dropoff_location END AS dropoff_location,
       coalesce(r.notes, '') AS notes
FROM (SELECT DISTINCT ON (request_id) * FROM booking_requests) r
JOIN cars c ON c.id = r.car_id
JOIN car_types t ON t.id = c.car_type_id
JOIN users u ON u.id = r.user_id
LEFT JOIN drivers d ON d.id = r.driver_id
