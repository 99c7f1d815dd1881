-- Player-day totals over every action type.
SELECT playerid, customerid, clientid, day,
  CAST(sum(magnvalconv) AS DECIMAL(28,2)) AS magnvalconv,
  CAST(sum(magnwinconv) AS DECIMAL(28,2)) AS magnwinconv,
  CAST(max(playerseniority) AS INTEGER) AS playerseniority
FROM daily_action
GROUP BY playerid, customerid, clientid, day
