WITH p AS (
  SELECT DISTINCT component, parameter_name,
         CASE WHEN regexp_matches(trim(parameter_value, e' \t\n\r'), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim(parameter_value, e' \t\n\r') AS INTEGER) END AS v
  FROM config_parameters
  WHERE parameter_name IN ('days_training_interval', 'days_prediction_interval')
)
SELECT component,
       MAX(v) FILTER (WHERE parameter_name = 'days_training_interval') AS days_training_interval,
       MAX(v) FILTER (WHERE parameter_name = 'days_prediction_interval') AS days_prediction_interval
FROM p GROUP BY component
