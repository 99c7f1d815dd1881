-- Player-day totals, day flags and mean gaps of online actions, for players with one in late May.
WITH online AS (
  SELECT * FROM daily_action WHERE wherechannel = 'Internet'
), cohort AS (
  SELECT DISTINCT playerid, customerid, clientid FROM online WHERE day BETWEEN DATE '2025-05-15' AND DATE '2025-05-31'
)
SELECT playerid, customerid, clientid, day,
  CAST(sum(magnvalconv) AS DECIMAL(28,2)) AS magnvalconv,
  CAST(sum(magnwinconv) AS DECIMAL(28,2)) AS magnwinconv,
  max(o.playerseniority) AS playerseniority,
  max(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') AND o.playerseniority <= 7 THEN 1 END) AS nday_df07_pp,
  max(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') AND o.playerseniority <= 14 THEN 1 END) AS nday_df14_pp,
  max(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') AND o.playerseniority <= 30 THEN 1 END) AS nday_df30_pp,
  max(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN 1 END) AS nday_hist_pp,
  avg(playerd2play) FILTER (o.playerseniority < 7) AS d2Play_df07,
  avg(playerd2playgame) FILTER (o.playerseniority < 7) AS d2PlayGame_df07,
  avg(playerd2playgametype) FILTER (o.playerseniority < 7) AS d2PlayGameType_df07,
  avg(playerd2play) FILTER (o.playerseniority < 14) AS d2Play_df14,
  avg(playerd2playgame) FILTER (o.playerseniority < 14) AS d2PlayGame_df14,
  avg(playerd2playgametype) FILTER (o.playerseniority < 14) AS d2PlayGameType_df14,
  avg(o.playerd2play) AS playerd2play, avg(o.playerd2playgame) AS playerd2playgame,
  avg(o.playerd2playgametype) AS playerd2playgametype
FROM online o JOIN cohort USING (playerid, customerid, clientid)
GROUP BY playerid, customerid, clientid, day
