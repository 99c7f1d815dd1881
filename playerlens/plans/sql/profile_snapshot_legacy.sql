-- Older snapshot conventions: wagering rows only, play without WINNING, mobile as not Internet.
SELECT playerid, customerid, clientid,
  CAST(sum(CASE WHEN upper(type) IN ('WAGER', 'SESSION') THEN coalesce(waghistconv, 0) ELSE 0 END) AS DECIMAL(38,2)) AS wagConv_hist,
  CAST(sum(CASE WHEN upper(type) IN ('WAGER', 'SESSION') THEN coalesce(winhistconv, 0) ELSE 0 END) AS DECIMAL(38,2)) AS winConv_hist,
  CAST(sum(CASE WHEN upper(type) IN ('WAGER', 'SESSION') AND channel <> 'Internet' THEN coalesce(waghistconv, 0) ELSE 0 END) AS DECIMAL(38,2)) AS wagConvMob_hist
FROM player_profile
WHERE waghistconv > 0
GROUP BY playerid, customerid, clientid
