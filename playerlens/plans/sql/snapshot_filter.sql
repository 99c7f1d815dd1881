-- Lifetime wager and win from Internet-channel snapshot rows.
SELECT playerid, customerid, clientid,
  CAST(sum(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN coalesce(waghistconv, 0) ELSE 0 END) AS DECIMAL(38,2)) AS wagConv_hist,
  CAST(sum(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN coalesce(winhistconv, 0) ELSE 0 END) AS DECIMAL(38,2)) AS winConv_hist
FROM player_profile
WHERE channel = 'Internet'
GROUP BY playerid, customerid, clientid
