WITH t AS (
  SELECT * FROM training_snapshots
  QUALIFY row_number() OVER (PARTITION BY client_id, day_of_data_capture, website_url
                             ORDER BY ingested_at DESC) = 1
), p AS (
  SELECT * FROM prediction_snapshots
  QUALIFY row_number() OVER (PARTITION BY client_id, day_of_data_capture, website_url
                             ORDER BY ingested_at DESC) = 1
), tl AS (
  UNPIVOT (SELECT day_of_data_capture, bounces, events, page_views, session_duration, sessions,
                  is_desktop, is_mobile, is_tablet FROM t)
  ON bounces, events, page_views, session_duration, sessions, is_desktop, is_mobile, is_tablet
  INTO NAME feature VALUE v
), pl AS (
  UNPIVOT (SELECT day_of_data_capture, bounces, events, page_views, session_duration, sessions,
                  is_desktop, is_mobile, is_tablet FROM p)
  ON bounces, events, page_views, session_duration, sessions, is_desktop, is_mobile, is_tablet
  INTO NAME feature VALUE v
), tm AS (
  SELECT day_of_data_capture, feature, AVG(v) AS training_mean FROM tl
  WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL
), pm AS (
  SELECT day_of_data_capture, feature, AVG(v) AS prediction_mean FROM pl
  WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL
)
SELECT COALESCE(tm.day_of_data_capture, pm.day_of_data_capture) AS day_of_data_capture,
       COALESCE(tm.feature, pm.feature) AS feature, training_mean, prediction_mean,
       prediction_mean - training_mean AS difference
FROM tm FULL OUTER JOIN pm ON tm.day_of_data_capture = pm.day_of_data_capture AND tm.feature = pm.feature
