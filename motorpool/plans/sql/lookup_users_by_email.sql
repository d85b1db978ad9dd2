SELECT r.attempt_id, u.id AS user_id, u.name AS user_name, u.role
FROM registrations r JOIN users u ON u.email = r.email
WHERE r.email <> ''
