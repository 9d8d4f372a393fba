WITH store AS (
  SELECT * FROM training_snapshots
  QUALIFY row_number() OVER (PARTITION BY client_id, day_of_data_capture, website_url
                             ORDER BY ingested_at DESC) = 1
)
SELECT client_id, AVG(days_since_last_session) AS avgdays FROM store GROUP BY client_id
