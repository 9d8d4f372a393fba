SELECT day_as_str, tstamp, unique_hash, threshold, accuracy, loss
FROM model_registry WHERE is_model_valid
ORDER BY day_as_str DESC, tstamp DESC, unique_hash ASC
LIMIT 1
