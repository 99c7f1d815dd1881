-- Wager and win over the last 1, 2, 7, 14 and 30 calendar days ending each active day.
WITH d AS (
  SELECT playerid, customerid, clientid, day,
    sum(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w,
    sum(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v
  FROM daily_action GROUP BY playerid, customerid, clientid, day
)
SELECT playerid, customerid, clientid, day,
  CAST(w AS DECIMAL(28,2)) AS wagConv_d0,
  CAST(sum(w) OVER (k RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS wagConv_d01,
  CAST(sum(w) OVER (k RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS wagConv_d07,
  CAST(sum(w) OVER (k RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS wagConv_d14,
  CAST(sum(w) OVER (k RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS wagConv_d30,
  CAST(v AS DECIMAL(28,2)) AS winConv_d0,
  CAST(sum(v) OVER (k RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS winConv_d01,
  CAST(sum(v) OVER (k RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS winConv_d07,
  CAST(sum(v) OVER (k RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS winConv_d14,
  CAST(sum(v) OVER (k RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS winConv_d30
FROM d
WINDOW k AS (PARTITION BY playerid, customerid, clientid ORDER BY day)
