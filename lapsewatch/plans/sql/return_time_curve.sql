WITH counted AS (
  SELECT s.clientId AS client_id, u.hostname, CAST(strptime(s.date, '%Y%m%d') AS DATE) AS day
  FROM web_sessions s,
       LATERAL (SELECT DISTINCT h.hit.page.hostname AS hostname FROM (SELECT unnest(s.hits) AS hit) h) u
  WHERE s.totals.visits = 1 AND s.clientId IS NOT NULL AND u.hostname IS NOT NULL
),
visits AS (SELECT hostname, client_id, day, count(*) AS n FROM counted GROUP BY ALL),
absences AS (
  SELECT hostname, sum(n) OVER w AS so_far, lead(day) OVER w AS back,
         coalesce(lead(day) OVER w, (SELECT CAST(strptime(max(date), '%Y%m%d') AS DATE) FROM web_sessions)) - day AS days
  FROM visits WINDOW w AS (PARTITION BY hostname, client_id ORDER BY day)
),
started AS (SELECT * FROM absences WHERE so_far > 1),
returns AS (SELECT hostname, days, count(*) AS returned FROM started WHERE back IS NOT NULL GROUP BY ALL),
risks AS (
  SELECT r.hostname, r.days, r.returned, count(*) AS at_risk
  FROM returns r JOIN started s ON s.hostname = r.hostname AND s.days >= r.days GROUP BY ALL
)
SELECT hostname, CAST(days AS INTEGER) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY hostname ORDER BY days) AS still_away
FROM risks
