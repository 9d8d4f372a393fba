WITH h AS (
  SELECT prediction_date, client_id, prediction FROM score_history
  QUALIFY row_number() OVER (PARTITION BY prediction_date, client_id ORDER BY scored_at DESC) = 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY prediction_date ORDER BY client_id) AS pos,
         COUNT(*) OVER (PARTITION BY prediction_date) AS n
  FROM h
), p AS (SELECT *, CAST((pos - 1) // 100 + 1 AS INTEGER) AS page FROM r),
ends AS (SELECT prediction_date, page, client_id AS cursor FROM p WHERE pos % 100 = 0 AND pos < n)
SELECT p.prediction_date, p.client_id, p.prediction, p.page, ends.cursor
FROM p LEFT JOIN ends USING (prediction_date, page)
