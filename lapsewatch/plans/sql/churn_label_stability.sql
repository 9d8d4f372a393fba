WITH store AS (
  SELECT client_id, website_url, day_of_data_capture AS day, days_since_last_session AS x FROM training_snapshots
  QUALIFY row_number() OVER (PARTITION BY client_id, day_of_data_capture, website_url ORDER BY ingested_at DESC) = 1
), days AS (
  SELECT website_url, day, AVG(x) FILTER (WHERE NOT isnan(x)) AS t FROM store GROUP BY ALL
), follows AS (
  SELECT website_url, day, t, lag(day) OVER w AS before, lag(t) OVER w AS t_before
  FROM days WINDOW w AS (PARTITION BY website_url ORDER BY day)
), pairs AS (
  SELECT b.client_id, b.website_url,
         COALESCE(NOT isnan(a.x) AND a.x > f.t_before, false) AS was,
         COALESCE(NOT isnan(b.x) AND b.x > f.t, false) AS now,
         COALESCE(NOT isnan(b.x) AND b.x > f.t_before, false) AS now_by_earlier
  FROM store b JOIN follows f USING (website_url, day)
  JOIN store a ON a.client_id = b.client_id AND a.website_url = b.website_url AND a.day = f.before
)
SELECT client_id, website_url, COUNT(*) AS pairs, COUNT(*) FILTER (WHERE was <> now) AS flips,
       COUNT(*) FILTER (WHERE was <> now AND was = now_by_earlier) AS threshold_flips,
       COUNT(*) FILTER (WHERE was <> now) / COUNT(*) AS flip_rate
FROM pairs GROUP BY client_id, website_url
