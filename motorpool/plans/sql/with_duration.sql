WITH b AS (
  SELECT DISTINCT id,
         CASE WHEN regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN start_date + CAST(start_time AS TIME) END AS start_ts,
         CASE WHEN regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN end_date + CAST(end_time AS TIME) END AS end_ts
  FROM bookings)
SELECT id, start_ts, end_ts,
       CAST(CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL
            THEN greatest(1, ceil(epoch(end_ts - start_ts) / 86400.0)) END AS INTEGER) AS duration_days
FROM b
