WITH r AS (
  SELECT request_id, route, tstamp, client_id, date, page,
         regexp_matches(date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\n?\z')
           AND try_strptime(regexp_replace(date, '\n$', ''), '%Y-%m-%d') IS NOT NULL AS date_ok
  FROM lookup_requests
), s AS (
  SELECT CAST(timezone('UTC', tstamp) AS DATE) AS day, route,
    CASE
      WHEN route = 'prediction' AND NOT COALESCE(regexp_matches(client_id, '^(?:[A-Za-z0-9.]+)\n?\z'), false)
        THEN 'invalid_client_id'
      WHEN route = 'predictions' AND NOT COALESCE(date_ok, false) THEN 'invalid_date'
      WHEN route = 'predictions' AND NOT (page IS NULL OR regexp_matches(page, '^(?:[A-Za-z0-9._]+)\n?\z'))
        THEN 'invalid_page'
      WHEN route = 'statistics' AND date IS NULL THEN 'missing_date'
      WHEN route = 'statistics' AND NOT COALESCE(date_ok, false) THEN 'invalid_date'
      ELSE 'ok' END AS status
  FROM r
)
SELECT day, route, status, CAST(COUNT(*) AS BIGINT) AS requests FROM s GROUP BY day, route, status
