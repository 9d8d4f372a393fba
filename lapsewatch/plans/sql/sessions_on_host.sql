SELECT clientId, visitId, date,
       CAST(len(list_filter(hits, lambda h: h.page.hostname = 'www.harbornews.example')) AS INTEGER) AS hits_on_host
FROM web_sessions
WHERE len(list_filter(hits, lambda h: h.page.hostname = 'www.harbornews.example')) > 0
