WITH h AS (
  SELECT prediction_date, client_id, prediction FROM score_history
  QUALIFY row_number() OVER (PARTITION BY prediction_date, client_id ORDER BY scored_at DESC) = 1
), b AS (
  SELECT prediction_date, client_id,
         CASE WHEN prediction IS NULL OR isnan(prediction) THEN NULL
              WHEN prediction >= 0 AND prediction <= 0.4 THEN 'loyal'
              WHEN prediction > 0.4 AND prediction <= 0.6 THEN 'neutral'
              WHEN prediction > 0.6 AND prediction <= 0.9 THEN 'churning'
              WHEN prediction > 0.9 AND prediction <= 1.0 THEN 'lost' END AS bucket
  FROM h
), pairs AS (
  SELECT prediction_date,
         lag(prediction_date) OVER w AS prev_day,
         COALESCE(lag(bucket) OVER w, 'none') AS from_bucket,
         COALESCE(bucket, 'none') AS to_bucket
  FROM b WINDOW w AS (PARTITION BY client_id ORDER BY prediction_date)
)
SELECT prediction_date, from_bucket, to_bucket, CAST(COUNT(*) AS BIGINT) AS clients
FROM pairs WHERE prev_day IS NOT NULL
GROUP BY prediction_date, from_bucket, to_bucket
