WITH counted AS (
  SELECT r.run_id, s.clientId, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE epoch_us(s.exported_at) > epoch_us(CAST(r.run_day AS TIMESTAMP) + INTERVAL 12 HOUR)) AS late
  FROM run_schedule r JOIN web_sessions s
    ON s.date BETWEEN strftime(r.run_day - r.days_prediction_interval, '%Y%m%d') AND strftime(r.run_day - 1, '%Y%m%d')
   AND list_contains(list_transform(s.hits, lambda h: h.page.hostname), r.website_url)
  WHERE r.mode = 'prediction' AND s.totals.visits = 1 AND s.clientId IS NOT NULL
  GROUP BY r.run_id, s.clientId
)
SELECT r.run_id, r.run_day, r.website_url, COUNT(*) FILTER (WHERE n - late > 1) AS clients_then,
       COUNT(*) FILTER (WHERE n > 1) AS clients_now,
       COUNT(*) FILTER (WHERE n - late > 1 AND late > 0) AS clients_changed,
       CAST(COALESCE(SUM(late), 0) AS BIGINT) AS late_sessions
FROM run_schedule r LEFT JOIN counted c USING (run_id)
WHERE r.mode = 'prediction' GROUP BY r.run_id, r.run_day, r.website_url
