-- Distinct games and products on the play rows of each player and month.
SELECT playerid, customerid, clientid, CAST(date_trunc('month', day) AS DATE) AS month,
  count(DISTINCT CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN objgameid END) AS ngame,
  count(DISTINCT CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN objprod END) AS nprod
FROM daily_action GROUP BY ALL
