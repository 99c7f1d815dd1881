-- Players whose last action day (any type) is outside 2025-05-15 .. 2025-05-31.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
)
SELECT playerid, customerid, clientid,
  CAST(sum(CASE WHEN play THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConv_hist,
  CAST(count(DISTINCT CASE WHEN play THEN day END) AS BIGINT) AS nday_hist
FROM a
GROUP BY playerid, customerid, clientid
HAVING NOT (max(day) BETWEEN DATE '2025-05-15' AND DATE '2025-05-31')
