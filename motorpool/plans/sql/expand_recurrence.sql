WITH r AS (
  SELECT request_id, recurring, recurring_days,
         CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) AS sd, CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) AS ed
  FROM (SELECT DISTINCT ON (request_id) * FROM booking_requests)
  WHERE regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
ok AS (SELECT * FROM r WHERE sd IS NOT NULL AND ed IS NOT NULL),
rep AS (
  SELECT ok.request_id, ok.sd, ok.ed, w.w, u.pos, u.dow, len(ok.recurring_days) AS n
  FROM ok, range(1, 9) w(w), unnest(ok.recurring_days) WITH ORDINALITY u(dow, pos)
  WHERE ok.recurring AND len(ok.recurring_days) > 0)
SELECT request_id, 0 AS slot_no, sd AS start_date, ed AS end_date FROM ok
UNION ALL
SELECT request_id, CAST(1 + (w - 1) * n + (pos - 1) AS INTEGER),
       sd + CAST(((dow - (dayofweek(sd)) + 7) % 7 + 7 * w) AS INTEGER),
       ed + CAST(((dow - (dayofweek(sd)) + 7) % 7 + 7 * w) AS INTEGER)
FROM rep
