WITH latest AS (
  SELECT client_id, arg_max_null(prediction, scored_at) AS prediction,
         arg_max_null(prediction_date, scored_at) AS prediction_date
  FROM score_history GROUP BY client_id
), d AS (SELECT MAX(prediction_date) AS newest FROM score_history)
SELECT client_id, prediction_date, prediction,
       CAST(date_diff('day', prediction_date, newest) AS INTEGER) AS days_stale
FROM latest, d WHERE prediction_date < newest
