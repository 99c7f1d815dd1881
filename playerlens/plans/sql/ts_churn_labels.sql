-- The player's overall last play day, its distance to 2025-06-01 and the churn flag, on every row.
WITH d AS (
  SELECT playerid, customerid, clientid, day,
    max(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN day END) AS lp
  FROM daily_action GROUP BY playerid, customerid, clientid, day
), m AS (
  SELECT playerid, customerid, clientid, day,
    max(lp) OVER (PARTITION BY playerid, customerid, clientid) AS maxdate
  FROM d
)
SELECT playerid, customerid, clientid, day, maxdate,
  CAST(date_diff('day', maxdate, DATE '2025-06-01') AS INTEGER) AS maxDiff,
  CASE WHEN date_diff('day', maxdate, DATE '2025-06-01') > 0 THEN 1 ELSE 0 END AS churned
FROM m
