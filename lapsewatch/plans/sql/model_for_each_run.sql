WITH runs AS (
  SELECT run_id, run_day, strftime(run_day, '%Y-%m-%d') AS run_text
  FROM run_schedule WHERE mode = 'prediction'
), ranked AS (
  SELECT r.run_id, m.unique_hash, m.day_as_str,
         row_number() OVER (PARTITION BY r.run_id
                            ORDER BY m.day_as_str DESC, m.tstamp DESC, m.unique_hash ASC) AS rn
  FROM runs r JOIN model_registry m ON m.is_model_valid AND m.day_as_str <= r.run_text
)
SELECT r.run_id, r.run_day, k.unique_hash, k.day_as_str
FROM runs r LEFT JOIN ranked k ON r.run_id = k.run_id AND k.rn = 1
