WITH c AS (SELECT DISTINCT ON (seq) * FROM status_changes),
v AS (SELECT * FROM c
      WHERE status IN ('pending', 'confirmed', 'cancelled', 'completed') AND id IN (SELECT id FROM bookings)),
l AS (SELECT id, arg_max(status, seq) AS st, arg_max(changed_at, seq) AS ch, count(DISTINCT seq) AS n
      FROM v GROUP BY id)
SELECT b.id, coalesce(l.st, b.status) AS status, coalesce(l.ch, b.updated_at) AS updated_at,
       coalesce(l.n, 0)::BIGINT AS applied_changes
FROM (SELECT DISTINCT ON (id) * FROM bookings) b LEFT JOIN l ON l.id = b.id
