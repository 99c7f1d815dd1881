-- Games and products: sums of per-day distinct counts, and lifetime distinct counts.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
), d AS (
  SELECT playerid, customerid, clientid, day,
    count(DISTINCT CASE WHEN play AND playerseniority = 0 THEN objgameid END) AS g0,
    count(DISTINCT CASE WHEN play AND playerseniority <= 7 THEN objgameid END) AS g7,
    count(DISTINCT CASE WHEN play AND playerseniority <= 14 THEN objgameid END) AS g14,
    count(DISTINCT CASE WHEN play AND playerseniority <= 30 THEN objgameid END) AS g30,
    count(DISTINCT CASE WHEN play AND playerseniority = 0 THEN objprod END) AS p0,
    count(DISTINCT CASE WHEN play AND playerseniority <= 7 THEN objprod END) AS p7,
    count(DISTINCT CASE WHEN play AND playerseniority <= 14 THEN objprod END) AS p14,
    count(DISTINCT CASE WHEN play AND playerseniority <= 30 THEN objprod END) AS p30
  FROM a GROUP BY playerid, customerid, clientid, day
), h AS (
  SELECT playerid, customerid, clientid,
    count(DISTINCT CASE WHEN play THEN objgameid END) AS gh,
    count(DISTINCT CASE WHEN play THEN objprod END) AS ph
  FROM a GROUP BY playerid, customerid, clientid
), s AS (
  SELECT playerid, customerid, clientid,
    sum(g0) AS g0, sum(g7) AS g7, sum(g14) AS g14, sum(g30) AS g30,
    sum(p0) AS p0, sum(p7) AS p7, sum(p14) AS p14, sum(p30) AS p30
  FROM d GROUP BY playerid, customerid, clientid
)
SELECT s.playerid, s.customerid, s.clientid,
  CAST(g0 AS BIGINT) AS ngame_df0, CAST(g7 AS BIGINT) AS ngame_df07, CAST(g14 AS BIGINT) AS ngame_df14,
  CAST(g30 AS BIGINT) AS ngame_df30, CAST(gh AS BIGINT) AS ngame_hist,
  CAST(p0 AS BIGINT) AS nprod_df0, CAST(p7 AS BIGINT) AS nprod_df07, CAST(p14 AS BIGINT) AS nprod_df14,
  CAST(p30 AS BIGINT) AS nprod_df30, CAST(ph AS BIGINT) AS nprod_hist,
  CASE WHEN g30 > 0 THEN g7::DOUBLE / g30::DOUBLE ELSE 0.0 END AS ngame_df07to30
FROM s JOIN h USING (playerid, customerid, clientid)
