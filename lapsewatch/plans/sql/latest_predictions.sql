SELECT client_id, arg_max_null(prediction, scored_at) AS prediction,
       arg_max_null(prediction_date, scored_at) AS prediction_date
FROM score_history GROUP BY client_id
