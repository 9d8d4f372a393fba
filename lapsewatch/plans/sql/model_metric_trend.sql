WITH runs AS (
  SELECT DISTINCT always_zero, day_as_str, tstamp, unique_hash, accuracy, loss
  FROM model_registry WHERE is_model_valid
)
SELECT day_as_str, tstamp, unique_hash, accuracy, loss,
       accuracy - lag(accuracy) OVER w AS accuracy_change,
       loss - lag(loss) OVER w AS loss_change
FROM runs WINDOW w AS (ORDER BY day_as_str, tstamp, unique_hash DESC)
