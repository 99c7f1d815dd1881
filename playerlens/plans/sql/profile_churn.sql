-- Last play day, its distance to the 2025-06-01 cutoff, and the churn flag.
WITH p AS (
  SELECT playerid, customerid, clientid,
    max(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN day END) AS maxdate
  FROM daily_action GROUP BY playerid, customerid, clientid
)
SELECT playerid, customerid, clientid, maxdate,
  CAST(date_diff('day', maxdate, DATE '2025-06-01') AS INTEGER) AS maxDiff,
  CASE WHEN date_diff('day', maxdate, DATE '2025-06-01') > 0 THEN 1 ELSE 0 END AS churned
FROM p
