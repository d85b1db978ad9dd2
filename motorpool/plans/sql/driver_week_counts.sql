WITH days AS (SELECT CAST(d AS DATE) AS on_date
              FROM generate_series(TIMESTAMP '2026-05-11', TIMESTAMP '2026-05-17', INTERVAL 1 DAY) g(d)),
     m AS (SELECT d.id AS viewer_id, t.trip_date, count(*) AS cnt
           FROM drivers d JOIN trips t
             ON contains(lower(coalesce(t.driver_name, '')), split_part(lower(d.name), ' ', 1))
           WHERE t.trip_date BETWEEN DATE '2026-05-11' AND DATE '2026-05-17'
           GROUP BY 1, 2)
SELECT d.id AS viewer_id, days.on_date, coalesce(m.cnt, 0)::BIGINT AS cnt, coalesce(m.cnt, 0) > 0 AS has_trips
FROM drivers d CROSS JOIN days
LEFT JOIN m ON m.viewer_id = d.id AND m.trip_date = days.on_date
