WITH counted AS (
  SELECT clientId AS client_id, CAST(COUNT(*) AS BIGINT) AS sessions
  FROM web_sessions
  WHERE date BETWEEN '20240302' AND '20240430' AND totals.visits = 1 AND clientId IS NOT NULL
    AND list_contains(list_transform(hits, lambda h: h.page.hostname), 'www.harbornews.example')
  GROUP BY clientId
  HAVING COUNT(*) > 1
)
SELECT client_id, sessions,
       CAST(row_number() OVER (ORDER BY sessions, client_id) AS BIGINT) AS position
FROM counted
