WITH h AS (
  SELECT prediction_date, prediction FROM score_history
  QUALIFY row_number() OVER (PARTITION BY prediction_date, client_id ORDER BY scored_at DESC) = 1
), b AS (
  SELECT prediction_date,
         CASE WHEN prediction IS NULL OR isnan(prediction) THEN NULL
              WHEN prediction >= 0 AND prediction <= 0.4 THEN 'loyal'
              WHEN prediction > 0.4 AND prediction <= 0.6 THEN 'neutral'
              WHEN prediction > 0.6 AND prediction <= 0.9 THEN 'churning'
              WHEN prediction > 0.9 AND prediction <= 1.0 THEN 'lost' END AS bucket
  FROM h
), per_day AS (
  SELECT prediction_date,
         CAST(COUNT(*) FILTER (WHERE bucket = 'loyal') AS BIGINT) AS loyal,
         CAST(COUNT(*) FILTER (WHERE bucket = 'neutral') AS BIGINT) AS neutral,
         CAST(COUNT(*) FILTER (WHERE bucket = 'churning') AS BIGINT) AS churning,
         CAST(COUNT(*) FILTER (WHERE bucket = 'lost') AS BIGINT) AS lost
  FROM b GROUP BY prediction_date
), counts AS (
  UNPIVOT per_day ON loyal, neutral, churning, lost INTO NAME segment VALUE clients
), shared AS (
  SELECT *, CASE WHEN SUM(clients) OVER (PARTITION BY prediction_date) > 0
                 THEN clients / SUM(clients) OVER (PARTITION BY prediction_date) END AS share
  FROM counts
)
SELECT prediction_date, segment, clients, share,
       share - lag(share) OVER (PARTITION BY segment ORDER BY prediction_date) AS share_change
FROM shared
