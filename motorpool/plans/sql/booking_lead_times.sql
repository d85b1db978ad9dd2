WITH b AS (
  SELECT DISTINCT id, start_date, start_time, created_at FROM bookings),
l AS (
  SELECT CAST(date_trunc('week', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS week_start,
         CASE WHEN regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN (epoch_us(start_date + CAST(start_time AS TIME)) - epoch_us(created_at)) / 3600000000.0 END AS lead_hours
  FROM b)
SELECT week_start, count(*)::BIGINT AS bookings, round(avg(lead_hours), 4) AS avg_lead_hours,
       round(min(lead_hours), 4) AS min_lead_hours, round(max(lead_hours), 4) AS max_lead_hours,
       count(*) FILTER (WHERE lead_hours < 0)::BIGINT AS created_after_start
FROM l GROUP BY week_start
