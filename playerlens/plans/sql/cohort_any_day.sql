-- Running lifetime wager for players with any row in 2025-05-15 .. 2025-05-31.
WITH k AS (
  SELECT DISTINCT playerid, customerid, clientid FROM daily_action
  WHERE day BETWEEN DATE '2025-05-15' AND DATE '2025-05-31'
), d AS (
  SELECT playerid, customerid, clientid, day,
    sum(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w
  FROM daily_action JOIN k USING (playerid, customerid, clientid)
  GROUP BY playerid, customerid, clientid, day
)
SELECT playerid, customerid, clientid, day,
  CAST(sum(w) OVER (PARTITION BY playerid, customerid, clientid ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS wagConv_hist
FROM d
