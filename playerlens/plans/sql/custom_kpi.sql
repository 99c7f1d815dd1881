-- Lifetime wager beside a caller-defined lifetime deposit total.
SELECT playerid, customerid, clientid,
  CAST(sum(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConv_hist,
  CAST(sum(CASE WHEN upper(type) = 'DEPOSIT' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS depositConv_hist
FROM daily_action
GROUP BY playerid, customerid, clientid
