WITH latest AS (
  SELECT client_id, arg_max_null(prediction, scored_at) AS prediction FROM score_history GROUP BY client_id
), asked AS (
  SELECT request_id, client_id FROM lookup_requests
  WHERE route = 'prediction' AND regexp_matches(client_id, '^(?:[A-Za-z0-9.]+)\n?\z')
)
SELECT a.request_id, a.client_id, l.client_id IS NOT NULL AS found, l.prediction
FROM asked a LEFT JOIN latest l ON a.client_id = l.client_id
