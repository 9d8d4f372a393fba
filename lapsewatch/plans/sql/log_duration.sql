WITH store AS (
  SELECT * FROM training_snapshots
  QUALIFY row_number() OVER (PARTITION BY client_id, day_of_data_capture, website_url
                             ORDER BY ingested_at DESC) = 1
), c AS (SELECT client_id, SUM(session_duration) AS d FROM store GROUP BY client_id)
SELECT client_id, CASE WHEN d > -1 THEN ln(1 + d) END AS session_duration FROM c
