WITH r AS (SELECT DISTINCT ON (request_id) * FROM booking_requests),
p AS (
  SELECT r.*,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(start_date, '%Y-%m-%d') END AS sd,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(end_date, '%Y-%m-%d') END AS ed,
         CASE WHEN regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
              THEN CAST(start_time || CASE WHEN length(start_time) = 5 THEN ':00' ELSE '' END AS TIME) END AS st,
         CASE WHEN regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
              THEN CAST(end_time || CASE WHEN length(end_time) = 5 THEN ':00' ELSE '' END AS TIME) END AS et
  FROM r)
SELECT request_id,
  CASE
    WHEN car_id IS NULL OR car_id = 0 OR coalesce(start_date, '') = '' OR coalesce(start_time, '') = ''
         OR coalesce(end_date, '') = '' OR coalesce(end_time, '') = '' OR coalesce(pickup_location, '') = ''
      THEN 'missing_field'
    WHEN driver_id IS NULL OR driver_id = 0 THEN 'missing_driver'
    WHEN car_id NOT IN (SELECT c.id FROM cars c JOIN car_types t ON c.car_type_id = t.id) THEN 'unknown_car'
    WHEN sd IS NULL OR ed IS NULL OR st IS NULL OR et IS NULL OR (CAST(ed AS DATE) + et) <= (CAST(sd AS DATE) + st)
      THEN 'bad_interval'
    WHEN user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
  END AS failure
FROM p
