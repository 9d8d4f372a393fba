WITH counted AS (
  SELECT s.clientId AS client_id, u.hostname, CAST(strptime(s.date, '%Y%m%d') AS DATE) AS day
  FROM web_sessions s,
       LATERAL (SELECT DISTINCT h.hit.page.hostname AS hostname FROM (SELECT unnest(s.hits) AS hit) h) u
  WHERE s.totals.visits = 1 AND s.clientId IS NOT NULL AND u.hostname IS NOT NULL
),
last_day AS (SELECT CAST(strptime(max(date), '%Y%m%d') AS DATE) AS last FROM web_sessions),
-- Every session is in the window of its own day and the 59 days after it.
kept AS (
  SELECT hostname, client_id, day + CAST(k AS INTEGER) AS day
  FROM counted, range(60) r(k)
  GROUP BY ALL HAVING count(*) > 1
),
gains AS (
  SELECT k.*, NOT EXISTS (SELECT 1 FROM kept b WHERE b.hostname = k.hostname AND b.client_id = k.client_id AND b.day = k.day - 1) AS gained,
         k.day > min(k.day) OVER (PARTITION BY hostname, client_id) AS known
  FROM kept k
),
losses AS (
  SELECT hostname, day + 1 AS day, count(*) AS lost FROM kept k
  WHERE NOT EXISTS (SELECT 1 FROM kept b WHERE b.hostname = k.hostname AND b.client_id = k.client_id AND b.day = k.day + 1)
  GROUP BY ALL
),
per_day AS (
  SELECT hostname, day, count(*) AS retained, count(*) FILTER (gained) AS gained, count(*) FILTER (gained AND known) AS won_back
  FROM gains GROUP BY ALL
),
calendar AS (
  SELECT hostname, CAST(unnest(generate_series(min(day), (SELECT last FROM last_day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM counted GROUP BY hostname
)
SELECT c.hostname, c.day, coalesce(retained, 0) AS retained, coalesce(gained, 0) AS gained,
       coalesce(won_back, 0) AS won_back, coalesce(lost, 0) AS lost
FROM calendar c LEFT JOIN per_day p USING (hostname, day) LEFT JOIN losses l USING (hostname, day)
