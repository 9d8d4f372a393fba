WITH d AS (
  SELECT DISTINCT always_zero, day_as_str, tstamp, unique_hash, accuracy, loss
  FROM model_registry WHERE is_model_valid
), top AS (
  SELECT * FROM d ORDER BY day_as_str DESC, tstamp DESC, unique_hash ASC LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY day_as_str DESC, tstamp DESC, unique_hash ASC) AS INTEGER) AS position,
       day_as_str, unique_hash, accuracy, loss
FROM top
