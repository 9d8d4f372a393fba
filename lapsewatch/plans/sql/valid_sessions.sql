SELECT clientId, visitId, date
FROM web_sessions
WHERE totals.visits = 1 AND clientId IS NOT NULL
