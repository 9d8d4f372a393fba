SELECT clientId AS client_id, MAX(date) AS newest_date,
       CAST(COALESCE(date_diff('day', CAST(try_strptime(MAX(date), '%Y%m%d') AS DATE), DATE '2024-04-30'), 0) AS INTEGER)
         AS days_since_last_session
FROM web_sessions
WHERE date BETWEEN '20240301' AND '20240430' AND totals.visits = 1 AND clientId IS NOT NULL
GROUP BY clientId
