WITH r AS (
  SELECT request_id, route, client_id, page,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\n?\z')
              THEN CAST(try_strptime(regexp_replace(date, '\n$', ''), '%Y-%m-%d') AS DATE) END AS d,
         date
  FROM lookup_requests
), v AS (
  SELECT *,
    CASE
      WHEN route = 'prediction' AND NOT COALESCE(regexp_matches(client_id, '^(?:[A-Za-z0-9.]+)\n?\z'), false)
        THEN 'invalid_client_id'
      WHEN route = 'predictions' AND d IS NULL THEN 'invalid_date'
      WHEN route = 'predictions' AND NOT (page IS NULL OR regexp_matches(page, '^(?:[A-Za-z0-9._]+)\n?\z'))
        THEN 'invalid_page'
      WHEN route = 'statistics' AND date IS NULL THEN 'missing_date'
      WHEN route = 'statistics' AND d IS NULL THEN 'invalid_date'
      ELSE 'ok' END AS status
  FROM r
), hist AS (
  SELECT prediction_date, client_id FROM score_history
  QUALIFY row_number() OVER (PARTITION BY prediction_date, client_id ORDER BY scored_at DESC) = 1
), latest AS (
  SELECT client_id, arg_max_null(prediction, scored_at) AS prediction FROM score_history GROUP BY client_id
), models AS (
  SELECT COUNT(*) AS n FROM (
    SELECT DISTINCT always_zero, day_as_str, tstamp, unique_hash FROM model_registry
    WHERE is_model_valid ORDER BY day_as_str DESC, tstamp DESC, unique_hash LIMIT 20)
), paged AS (
  SELECT v.request_id, h.client_id,
         row_number() OVER (PARTITION BY v.request_id ORDER BY h.client_id) AS k,
         COUNT(*) OVER (PARTITION BY v.request_id) AS remaining
  FROM v JOIN hist h ON h.prediction_date = v.d AND (v.page IS NULL OR h.client_id > v.page)
  WHERE v.route = 'predictions' AND v.status = 'ok'
), pages AS (
  SELECT request_id, CAST(LEAST(MAX(remaining), 100) AS INTEGER) AS rows_returned,
         MAX(CASE WHEN k = 100 AND remaining > 100 THEN client_id END) AS next_cursor
  FROM paged GROUP BY request_id
)
SELECT v.request_id, v.route, v.status,
  CASE WHEN v.status <> 'ok' THEN NULL
       WHEN v.route = 'prediction' THEN l.client_id IS NOT NULL
       WHEN v.route = 'statistics' THEN v.d IN (SELECT prediction_date FROM hist)
  END AS found,
  CASE WHEN v.status = 'ok' AND v.route = 'prediction' THEN l.prediction END AS prediction,
  CASE WHEN v.status <> 'ok' THEN NULL
       WHEN v.route = 'predictions' THEN COALESCE(p.rows_returned, 0)
       WHEN v.route = 'models' THEN CAST((SELECT n FROM models) AS INTEGER)
  END AS rows_returned,
  p.next_cursor
FROM v
LEFT JOIN latest l ON v.route = 'prediction' AND v.client_id = l.client_id
LEFT JOIN pages p ON v.request_id = p.request_id
