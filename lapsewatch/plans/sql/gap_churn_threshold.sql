WITH clients AS (
  SELECT clientId AS client_id, list_distinct(list(date)) AS dates
  FROM web_sessions
  WHERE date BETWEEN '20240302' AND '20240430' AND totals.visits = 1 AND clientId IS NOT NULL
    AND list_contains(list_transform(hits, lambda h: h.page.hostname), 'www.harbornews.example')
  GROUP BY clientId
  HAVING COUNT(*) > 1
), gaps AS (
  SELECT date_diff('day', CAST(strptime(list_min(dates), '%Y%m%d') AS DATE),
                   CAST(strptime(list_max(dates), '%Y%m%d') AS DATE)) / (len(dates) - 1) AS avg_gap
  FROM clients WHERE len(dates) >= 2
)
SELECT AVG(avg_gap) AS threshold, CAST(COUNT(avg_gap) AS BIGINT) AS clients FROM gaps
