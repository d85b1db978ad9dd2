WITH w AS (SELECT CAST(d AS DATE) AS week_start
           FROM generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2026-06-29', INTERVAL 7 DAY) g(d)),
     b AS (SELECT DISTINCT * FROM bookings WHERE status IN ('pending', 'confirmed', 'completed'))
SELECT w.week_start, b.id, coalesce(t.name, '') AS type_name, coalesce(b.car_name, '') AS car_name,
       coalesce(b.driver_name, '') AS driver_name, coalesce(b.user_name, '') AS user_name,
       CASE WHEN NOT ((w.week_start + 0) BETWEEN b.start_date AND b.end_date) THEN ''
            WHEN (w.week_start + 0) = b.start_date THEN substr(b.start_time, 1, 5)
            WHEN (w.week_start + 0) = b.end_date THEN substr(b.end_time, 1, 5)
            ELSE '◄►' END AS day_0,
       CASE WHEN NOT ((w.week_start + 1) BETWEEN b.start_date AND b.end_date) THEN ''
            WHEN (w.week_start + 1) = b.start_date THEN substr(b.start_time, 1, 5)
            WHEN (w.week_start + 1) = b.end_date THEN substr(b.end_time, 1, 5)
            ELSE '◄►' END AS day_1,
       CASE WHEN NOT ((w.week_start + 2) BETWEEN b.start_date AND b.end_date) THEN ''
            WHEN (w.week_start + 2) = b.start_date THEN substr(b.start_time, 1, 5)
            WHEN (w.week_start + 2) = b.end_date THEN substr(b.end_time, 1, 5)
            ELSE '◄►' END AS day_2,
       CASE WHEN NOT ((w.week_start + 3) BETWEEN b.start_date AND b.end_date) THEN ''
            WHEN (w.week_start + 3) = b.start_date THEN substr(b.start_time, 1, 5)
            WHEN (w.week_start + 3) = b.end_date THEN substr(b.end_time, 1, 5)
            ELSE '◄►' END AS day_3,
       CASE WHEN NOT ((w.week_start + 4) BETWEEN b.start_date AND b.end_date) THEN ''
            WHEN (w.week_start + 4) = b.start_date THEN substr(b.start_time, 1, 5)
            WHEN (w.week_start + 4) = b.end_date THEN substr(b.end_time, 1, 5)
            ELSE '◄►' END AS day_4,
       CASE WHEN NOT ((w.week_start + 5) BETWEEN b.start_date AND b.end_date) THEN ''
            WHEN (w.week_start + 5) = b.start_date THEN substr(b.start_time, 1, 5)
            WHEN (w.week_start + 5) = b.end_date THEN substr(b.end_time, 1, 5)
            ELSE '◄►' END AS day_5,
       CASE WHEN NOT ((w.week_start + 6) BETWEEN b.start_date AND b.end_date) THEN ''
            WHEN (w.week_start + 6) = b.start_date THEN substr(b.start_time, 1, 5)
            WHEN (w.week_start + 6) = b.end_date THEN substr(b.end_time, 1, 5)
            ELSE '◄►' END AS day_6,
       coalesce(b.pickup_location, '') AS pickup_location, b.status
FROM w JOIN b ON b.start_date <= w.week_start + 6 AND b.end_date >= w.week_start
LEFT JOIN car_types t ON t.id = b.car_type_id
