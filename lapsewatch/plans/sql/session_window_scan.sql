SELECT clientId, visitId, date, totals.visits AS visits, totals.hits AS hits,
       totals.pageviews AS pageviews, totals.timeOnSite AS timeOnSite,
       totals.bounces AS bounces, device.deviceCategory AS deviceCategory
FROM web_sessions
WHERE date BETWEEN '20240301' AND '20240430'
