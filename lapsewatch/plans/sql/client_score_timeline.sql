WITH h AS (
  SELECT prediction_date, client_id, prediction FROM score_history
  QUALIFY row_number() OVER (PARTITION BY prediction_date, client_id ORDER BY scored_at DESC) = 1
)
SELECT client_id, prediction_date, prediction,
       lag(prediction_date) OVER w AS previous_date,
       prediction - lag(prediction) OVER w AS change
FROM h WINDOW w AS (PARTITION BY client_id ORDER BY prediction_date)
