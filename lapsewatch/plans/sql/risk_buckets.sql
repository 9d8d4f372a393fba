WITH h AS (
  SELECT prediction_date, client_id, prediction FROM score_history
  QUALIFY row_number() OVER (PARTITION BY prediction_date, client_id ORDER BY scored_at DESC) = 1
)
SELECT prediction_date, client_id, prediction,
       CASE WHEN prediction IS NULL OR isnan(prediction) THEN NULL
            WHEN prediction >= 0 AND prediction <= 0.4 THEN 'loyal'
            WHEN prediction > 0.4 AND prediction <= 0.6 THEN 'neutral'
            WHEN prediction > 0.6 AND prediction <= 0.9 THEN 'churning'
            WHEN prediction > 0.9 AND prediction <= 1.0 THEN 'lost' END AS bucket
FROM h
