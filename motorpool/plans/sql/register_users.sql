WITH v AS (SELECT * FROM registrations
           WHERE coalesce(name, '') <> '' AND coalesce(email, '') <> '' AND email NOT IN (SELECT email FROM users)),
w AS (SELECT attempt_id, requested_at FROM (
        SELECT attempt_id, requested_at, row_number() OVER (PARTITION BY email ORDER BY requested_at, attempt_id) AS rn
        FROM v) WHERE rn = 1),
n AS (SELECT attempt_id, (SELECT max(id) FROM users) + row_number() OVER (ORDER BY requested_at, attempt_id) AS user_id FROM w)
SELECT r.attempt_id,
       CASE WHEN coalesce(r.name, '') = '' OR coalesce(r.email, '') = '' THEN 'missing_field'
            WHEN n.user_id IS NULL THEN 'email_taken' ELSE 'created' END AS outcome,
       n.user_id::BIGINT AS user_id
FROM registrations r LEFT JOIN n ON n.attempt_id = r.attempt_id
