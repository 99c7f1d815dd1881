-- Lifetime wager from the snapshot beside lifetime deposits from the second snapshot.
WITH s AS (
  SELECT playerid, customerid, clientid,
    sum(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN coalesce(waghistconv, 0) ELSE 0 END) AS w
  FROM player_profile GROUP BY playerid, customerid, clientid
), o AS (
  SELECT playerid, customerid, clientid, sum(coalesce(deposithistconv, 0)) AS dep
  FROM player_profile_other GROUP BY playerid, customerid, clientid
)
SELECT s.playerid, s.customerid, s.clientid,
  CAST(w AS DECIMAL(38,2)) AS wagConv_hist, CAST(dep AS DECIMAL(38,2)) AS deposithistconv
FROM s JOIN o USING (playerid, customerid, clientid)
