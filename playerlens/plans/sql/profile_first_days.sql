-- Wagers and wins in the first days after start.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
)
SELECT playerid, customerid, clientid,
  CAST(sum(CASE WHEN play AND playerseniority = 0 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConv_df0,
  CAST(sum(CASE WHEN play AND playerseniority <= 1 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConv_df01,
  CAST(sum(CASE WHEN play AND playerseniority <= 7 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConv_df07,
  CAST(sum(CASE WHEN play AND playerseniority <= 14 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConv_df14,
  CAST(sum(CASE WHEN play AND playerseniority <= 30 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConv_df30,
  CAST(sum(CASE WHEN play AND playerseniority = 0 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS winConv_df0,
  CAST(sum(CASE WHEN play AND playerseniority <= 1 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS winConv_df01,
  CAST(sum(CASE WHEN play AND playerseniority <= 7 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS winConv_df07,
  CAST(sum(CASE WHEN play AND playerseniority <= 14 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS winConv_df14,
  CAST(sum(CASE WHEN play AND playerseniority <= 30 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS winConv_df30
FROM a
GROUP BY playerid, customerid, clientid
