WITH store AS (
  SELECT * FROM training_snapshots
  QUALIFY row_number() OVER (PARTITION BY client_id, day_of_data_capture, website_url
                             ORDER BY ingested_at DESC) = 1
), c AS (
  SELECT client_id, SUM(bounces) + 1 AS b, SUM(events) + 1 AS e, SUM(page_views) + 1 AS p,
         SUM(sessions) + 1 AS s
  FROM store GROUP BY client_id
)
SELECT client_id,
       CASE WHEN b > 0 THEN (pow(b, 0.5) - 1) / 0.5 END AS bounces,
       CASE WHEN e > 0 THEN ln(e) END AS events,
       CASE WHEN p > 0 THEN (pow(p, -1.0) - 1) / -1.0 END AS page_views,
       CASE WHEN s > 0 THEN (pow(s, 0.25) - 1) / 0.25 END AS sessions
FROM c
