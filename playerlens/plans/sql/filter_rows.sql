-- Casino rows of players in the last-day cohort.
WITH k AS (
  SELECT playerid, customerid, clientid FROM daily_action
  GROUP BY playerid, customerid, clientid
  HAVING max(day) BETWEEN DATE '2025-05-15' AND DATE '2025-05-31'
), a AS (
  SELECT d.*, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play
  FROM daily_action d JOIN k USING (playerid, customerid, clientid)
  WHERE objprod = 'casino'
)
SELECT playerid, customerid, clientid,
  CAST(sum(CASE WHEN play THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConv_hist,
  CAST(count(DISTINCT CASE WHEN play THEN day END) AS BIGINT) AS nday_hist
FROM a
GROUP BY playerid, customerid, clientid
