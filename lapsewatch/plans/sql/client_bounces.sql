SELECT clientId AS client_id, CAST(COUNT(totals.bounces) AS BIGINT) AS bounces
FROM web_sessions
WHERE totals.visits = 1 AND clientId IS NOT NULL
GROUP BY clientId
