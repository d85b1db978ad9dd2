SELECT b.id, coalesce(t.name, '') AS type_name, coalesce(b.car_name, '') AS car_name,
       coalesce(b.driver_name, '') AS driver_name, coalesce(b.user_name, '') AS user_name,
       CASE WHEN NOT ((DATE '2026-05-11' + 0) BETWEEN b.start_date AND b.end_date) THEN ''
            WHEN (DATE '2026-05-11' + 0) = b.start_date THEN substr(b.start_time, 1, 5)
            WHEN (DATE '2026-05-11' + 0) = b.end_date THEN substr(b.end_time, 1, 5)
            ELSE '◄►' END AS day_0,
       CASE WHEN NOT ((DATE '2026-05-11' + 1) BETWEEN b.start_date AND b.end_date) THEN ''
            WHEN (DATE '2026-05-11' + 1) = b.start_date THEN substr(b.start_time, 1, 5)
            WHEN (DATE '2026-05-11' + 1) = b.end_date THEN substr(b.end_time, 1, 5)
            ELSE '◄►' END AS day_1,
       CASE WHEN NOT ((DATE '2026-05-11' + 2) BETWEEN b.start_date AND b.end_date) THEN ''
            WHEN (DATE '2026-05-11' + 2) = b.start_date THEN substr(b.start_time, 1, 5)
            WHEN (DATE '2026-05-11' + 2) = b.end_date THEN substr(b.end_time, 1, 5)
            ELSE '◄►' END AS day_2,
       CASE WHEN NOT ((DATE '2026-05-11' + 3) BETWEEN b.start_date AND b.end_date) THEN ''
            WHEN (DATE '2026-05-11' + 3) = b.start_date THEN substr(b.start_time, 1, 5)
            WHEN (DATE '2026-05-11' + 3) = b.end_date THEN substr(b.end_time, 1, 5)
            ELSE '◄►' END AS day_3,
       CASE WHEN NOT ((DATE '2026-05-11' + 4) BETWEEN b.start_date AND b.end_date) THEN ''
            WHEN (DATE '2026-05-11' + 4) = b.start_date THEN substr(b.start_time, 1, 5)
            WHEN (DATE '2026-05-11' + 4) = b.end_date THEN substr(b.end_time, 1, 5)
            ELSE '◄►' END AS day_4,
       CASE WHEN NOT ((DATE '2026-05-11' + 5) BETWEEN b.start_date AND b.end_date) THEN ''
            WHEN (DATE '2026-05-11' + 5) = b.start_date THEN substr(b.start_time, 1, 5)
            WHEN (DATE '2026-05-11' + 5) = b.end_date THEN substr(b.end_time, 1, 5)
            ELSE '◄►' END AS day_5,
       CASE WHEN NOT ((DATE '2026-05-11' + 6) BETWEEN b.start_date AND b.end_date) THEN ''
            WHEN (DATE '2026-05-11' + 6) = b.start_date THEN substr(b.start_time, 1, 5)
            WHEN (DATE '2026-05-11' + 6) = b.end_date THEN substr(b.end_time, 1, 5)
            ELSE '◄►' END AS day_6,
       coalesce(b.pickup_location, '') AS pickup_location, b.status
FROM (SELECT DISTINCT * FROM bookings
      WHERE status IN ('pending', 'confirmed', 'completed')
        AND start_date <= DATE '2026-05-11' + 6 AND end_date >= DATE '2026-05-11') b
LEFT JOIN car_types t ON t.id = b.car_type_id
