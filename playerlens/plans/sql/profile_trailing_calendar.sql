-- Wagers and wins on 2025-06-30 and over the last 2, 7, 14, 30 calendar days.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
)
SELECT playerid, customerid, clientid,
  CAST(sum(CASE WHEN play AND day = DATE '2025-06-30' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConv_d0,
  CAST(sum(CASE WHEN play AND day BETWEEN DATE '2025-06-29' AND DATE '2025-06-30' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConv_d01,
  CAST(sum(CASE WHEN play AND day > DATE '2025-06-23' AND day <= DATE '2025-06-30' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConv_d07,
  CAST(sum(CASE WHEN play AND day > DATE '2025-06-16' AND day <= DATE '2025-06-30' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConv_d14,
  CAST(sum(CASE WHEN play AND day > DATE '2025-05-31' AND day <= DATE '2025-06-30' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConv_d30,
  CAST(sum(CASE WHEN play AND day = DATE '2025-06-30' THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS winConv_d0,
  CAST(sum(CASE WHEN play AND day BETWEEN DATE '2025-06-29' AND DATE '2025-06-30' THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS winConv_d01,
  CAST(sum(CASE WHEN play AND day > DATE '2025-06-23' AND day <= DATE '2025-06-30' THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS winConv_d07,
  CAST(sum(CASE WHEN play AND day > DATE '2025-06-16' AND day <= DATE '2025-06-30' THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS winConv_d14,
  CAST(sum(CASE WHEN play AND day > DATE '2025-05-31' AND day <= DATE '2025-06-30' THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS winConv_d30
FROM a
GROUP BY playerid, customerid, clientid
