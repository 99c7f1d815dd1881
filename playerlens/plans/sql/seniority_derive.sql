-- Seniority recomputed from the first action day, beside the delivered value.
WITH d AS (
  SELECT playerid, customerid, clientid, day, max(playerseniority) AS delivered_max
  FROM daily_action GROUP BY playerid, customerid, clientid, day
)
SELECT playerid, customerid, clientid, day,
  CAST(date_diff('day', min(day) OVER (PARTITION BY playerid, customerid, clientid), day) AS INTEGER) AS seniority,
  CAST(delivered_max AS INTEGER) AS delivered_max
FROM d
