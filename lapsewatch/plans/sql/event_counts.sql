SELECT clientId AS client_id,
       CAST(SUM(COALESCE(totals.hits, 0)) - SUM(COALESCE(totals.pageviews, 0)) AS BIGINT) AS events
FROM web_sessions
WHERE totals.visits = 1 AND clientId IS NOT NULL
GROUP BY clientId
