WITH numbered AS (
  SELECT *, row_number() OVER (
           PARTITION BY clientId, visitId, visitNumber, visitStartTime, date, totals, device, hits, exported_at
           ORDER BY visitId) AS copy_no
  FROM web_sessions
), reasons AS (
  SELECT date,
    CASE WHEN copy_no > 1 THEN 'duplicate'
         WHEN clientId IS NULL THEN 'no_client'
         WHEN totals.visits IS NULL OR totals.visits <> 1 THEN 'not_a_visit'
         WHEN hits IS NULL OR len(hits) = 0 THEN 'no_hits'
         WHEN totals.pageviews > totals.hits THEN 'pageviews_exceed_hits'
         ELSE 'ok' END AS reason
  FROM numbered
)
SELECT date, reason, CAST(COUNT(*) AS BIGINT) AS rows FROM reasons GROUP BY date, reason
