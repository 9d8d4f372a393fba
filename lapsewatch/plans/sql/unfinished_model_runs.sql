SELECT unique_hash, MIN(day_as_str) AS day_as_str, MIN(tstamp) AS started
FROM model_registry
GROUP BY unique_hash
HAVING NOT bool_or(is_model_valid)
