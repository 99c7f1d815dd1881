-- Full-history running wager; June 2025 rows above 100 returned.
WITH d AS (
  SELECT playerid, customerid, clientid, day,
    sum(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w
  FROM daily_action GROUP BY playerid, customerid, clientid, day
), r AS (
  SELECT playerid, customerid, clientid, day,
    CAST(sum(w) OVER (PARTITION BY playerid, customerid, clientid ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS wagConv_hist
  FROM d
)
SELECT * FROM r WHERE day >= DATE '2025-06-01' AND wagConv_hist > 100
