-- Snapshot lifetime wager beside action first-week wager and active days.
WITH s AS (
  SELECT playerid, customerid, clientid,
    sum(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN coalesce(waghistconv, 0) ELSE 0 END) AS w
  FROM player_profile GROUP BY playerid, customerid, clientid
), a AS (
  SELECT playerid, customerid, clientid,
    sum(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') AND playerseniority <= 7 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w7,
    count(DISTINCT CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN day END) AS d
  FROM daily_action GROUP BY playerid, customerid, clientid
)
SELECT s.playerid, s.customerid, s.clientid,
  CAST(w AS DECIMAL(28,2)) AS wagConv_hist, CAST(w7 AS DECIMAL(28,2)) AS wagConv_df07, CAST(d AS BIGINT) AS nday_hist
FROM s JOIN a USING (playerid, customerid, clientid)
