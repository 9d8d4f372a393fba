WITH scores AS (
  SELECT prediction_date, client_id, prediction AS p FROM score_history
  QUALIFY row_number() OVER (PARTITION BY prediction_date, client_id ORDER BY scored_at DESC) = 1
), segments AS (
  SELECT prediction_date, client_id, CASE WHEN p <= 0.4 THEN 'loyal' WHEN p <= 0.6 THEN 'neutral'
                                          WHEN p <= 0.9 THEN 'churning' ELSE 'lost' END AS bucket
  FROM scores WHERE p >= 0 AND p <= 1
), models AS (
  SELECT d.prediction_date, m.unique_hash, m.threshold AS h
  FROM (SELECT DISTINCT prediction_date FROM segments) d
  JOIN model_registry m ON m.is_model_valid AND m.day_as_str <= strftime(d.prediction_date, '%Y-%m-%d')
  QUALIFY row_number() OVER (PARTITION BY d.prediction_date
                             ORDER BY m.day_as_str DESC, m.tstamp DESC, m.unique_hash ASC) = 1
), known AS (
  SELECT s.*, m.unique_hash, m.h FROM segments s JOIN models m USING (prediction_date)
  WHERE date_diff('day', s.prediction_date, (SELECT CAST(strptime(MAX(date), '%Y%m%d') AS DATE) FROM web_sessions)) >= m.h
), visits AS (
  SELECT DISTINCT clientId AS client_id, CAST(strptime(date, '%Y%m%d') AS DATE) AS day
  FROM web_sessions WHERE totals.visits = 1 AND clientId IS NOT NULL
), judged AS (
  SELECT k.*, EXISTS (SELECT 1 FROM visits v WHERE v.client_id = k.client_id
                      AND date_diff('day', k.prediction_date, v.day) BETWEEN 1 AND k.h) AS back FROM known k
)
SELECT unique_hash, bucket, COUNT(*) AS scores, COUNT(*) FILTER (WHERE back) AS returned,
       COUNT(*) FILTER (WHERE back) / COUNT(*) AS return_rate
FROM judged GROUP BY unique_hash, bucket
