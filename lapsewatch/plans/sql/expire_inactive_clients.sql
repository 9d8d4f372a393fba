WITH stored AS (
  SELECT 'web_sessions' AS table_name, date AS day, clientId AS client_id FROM web_sessions
  UNION ALL SELECT 'training_snapshots', strftime(day_of_data_capture, '%Y%m%d'), client_id FROM training_snapshots
  UNION ALL SELECT 'prediction_snapshots', strftime(day_of_data_capture, '%Y%m%d'), client_id FROM prediction_snapshots
  UNION ALL SELECT 'score_history', strftime(prediction_date, '%Y%m%d'), client_id FROM score_history
),
last_seen AS (SELECT clientId AS client_id, max(date) AS last FROM web_sessions WHERE clientId IS NOT NULL GROUP BY ALL),
marked AS (
  SELECT s.*, s.client_id IS NOT NULL AND coalesce(l.last, '') < '20240302' AS expired
  FROM stored s LEFT JOIN last_seen l USING (client_id)
)
SELECT table_name, day, count(*) AS rows_before, count(*) FILTER (expired) AS rows_deleted,
       count(DISTINCT client_id) FILTER (expired) AS clients_deleted
FROM marked GROUP BY ALL
