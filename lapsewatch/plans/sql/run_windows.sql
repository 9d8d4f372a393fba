SELECT run_id, run_day, mode, website_url,
       CAST(run_day - INTERVAL (days_prediction_interval + days_training_interval) DAY AS DATE) AS training_from,
       CAST(run_day - INTERVAL (days_prediction_interval + 1) DAY AS DATE) AS training_to,
       CAST(run_day - INTERVAL (days_prediction_interval) DAY AS DATE) AS prediction_from,
       CAST(run_day - INTERVAL 1 DAY AS DATE) AS prediction_to
FROM run_schedule
