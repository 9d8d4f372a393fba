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
)
SELECT prediction_date,
       CAST(COUNT(*) FILTER (WHERE bucket = 'loyal') AS DOUBLE) AS loyal,
       CAST(COUNT(*) FILTER (WHERE bucket = 'neutral') AS DOUBLE) AS neutral,
       CAST(COUNT(*) FILTER (WHERE bucket = 'churning') AS DOUBLE) AS churning,
       CAST(COUNT(*) FILTER (WHERE bucket = 'lost') AS DOUBLE) AS lost
FROM b GROUP BY prediction_date
