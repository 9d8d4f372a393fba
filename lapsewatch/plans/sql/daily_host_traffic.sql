WITH numbered AS (
  SELECT row_number() OVER () AS rid, date, hits FROM web_sessions
), hit_hosts AS (
  SELECT date, rid, unnest(list_transform(hits, lambda h: h.page.hostname)) AS hostname FROM numbered
)
SELECT date, hostname, CAST(COUNT(DISTINCT rid) AS BIGINT) AS sessions, CAST(COUNT(*) AS BIGINT) AS hits
FROM hit_hosts
WHERE hostname IS NOT NULL
GROUP BY date, hostname
