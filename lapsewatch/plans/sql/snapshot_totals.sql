WITH store AS (
  SELECT * FROM training_snapshots
  QUALIFY row_number() OVER (PARTITION BY client_id, day_of_data_capture, website_url
                             ORDER BY ingested_at DESC) = 1
)
SELECT client_id, SUM(bounces) AS bounces, SUM(events) AS events, SUM(page_views) AS page_views,
       SUM(session_duration) AS session_duration, SUM(sessions) AS sessions,
       CAST(COUNT(*) AS BIGINT) AS n_snapshots
FROM store GROUP BY client_id
