SELECT prediction_date, client_id, prediction, scored_at FROM score_history
QUALIFY row_number() OVER (PARTITION BY prediction_date, client_id ORDER BY scored_at DESC) = 1
