WITH latest AS (
  SELECT client_id, arg_max_null(prediction, scored_at) AS p FROM score_history GROUP BY client_id
), segments AS (
  SELECT client_id, CASE WHEN p <= 0.4 THEN 'loyal' WHEN p <= 0.6 THEN 'neutral' WHEN p <= 0.9 THEN 'churning'
                         ELSE 'lost' END AS bucket
  FROM latest WHERE p >= 0 AND p <= 1
), hits AS (
  SELECT clientId AS client_id, unnest(hits) AS h FROM web_sessions WHERE totals.visits = 1
), reads AS (
  SELECT client_id, regexp_extract(h.page.pagePath, '^/([^/?#]*)', 1) AS section FROM hits
  WHERE h.type = 'PAGE' AND h.page.hostname = 'www.harbornews.example' AND h.page.pagePath LIKE '/%'
), found AS (
  SELECT section, bucket, COUNT(DISTINCT client_id) AS clients, COUNT(*) AS page_reads
  FROM reads JOIN segments USING (client_id) GROUP BY section, bucket
)
SELECT section, bucket, clients, page_reads, clients / SUM(clients) OVER (PARTITION BY section) AS share FROM found
