-- Running lifetime wager and win per player-day.
WITH d AS (
  SELECT playerid, customerid, clientid, day,
    sum(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w,
    sum(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v
  FROM daily_action GROUP BY playerid, customerid, clientid, day
)
SELECT playerid, customerid, clientid, day,
  CAST(sum(w) OVER cum AS DECIMAL(28,2)) AS wagConv_hist,
  CAST(sum(v) OVER cum AS DECIMAL(28,2)) AS winConv_hist
FROM d
WINDOW cum AS (PARTITION BY playerid, customerid, clientid ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
