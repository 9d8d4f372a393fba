SELECT clientId AS client_id,
       list_sort(list_distinct(list(date)), 'DESC') AS session_dates,
       CAST(len(list_distinct(list(date))) AS INTEGER) AS n_dates
FROM web_sessions
WHERE totals.visits = 1 AND clientId IS NOT NULL
GROUP BY clientId
