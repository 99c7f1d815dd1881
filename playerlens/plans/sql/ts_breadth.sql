-- Running sums of per-day distinct games and products.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
), d AS (
  SELECT playerid, customerid, clientid, day,
    count(DISTINCT CASE WHEN play AND playerseniority = 0 THEN objgameid END) AS g0,
    count(DISTINCT CASE WHEN play AND playerseniority <= 7 THEN objgameid END) AS g7,
    count(DISTINCT CASE WHEN play AND playerseniority <= 14 THEN objgameid END) AS g14,
    count(DISTINCT CASE WHEN play AND playerseniority <= 30 THEN objgameid END) AS g30,
    count(DISTINCT CASE WHEN play THEN objgameid END) AS gh,
    count(DISTINCT CASE WHEN play AND playerseniority = 0 THEN objprod END) AS p0,
    count(DISTINCT CASE WHEN play AND playerseniority <= 7 THEN objprod END) AS p7,
    count(DISTINCT CASE WHEN play AND playerseniority <= 14 THEN objprod END) AS p14,
    count(DISTINCT CASE WHEN play AND playerseniority <= 30 THEN objprod END) AS p30,
    count(DISTINCT CASE WHEN play THEN objprod END) AS ph
  FROM a GROUP BY playerid, customerid, clientid, day
), c AS (
  SELECT playerid, customerid, clientid, day,
    sum(g0) OVER cum AS g0, sum(g7) OVER cum AS g7, sum(g14) OVER cum AS g14, sum(g30) OVER cum AS g30, sum(gh) OVER cum AS gh,
    sum(p0) OVER cum AS p0, sum(p7) OVER cum AS p7, sum(p14) OVER cum AS p14, sum(p30) OVER cum AS p30, sum(ph) OVER cum AS ph
  FROM d
  WINDOW cum AS (PARTITION BY playerid, customerid, clientid ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT playerid, customerid, clientid, day,
  CAST(g0 AS BIGINT) AS ngame_df0, CAST(g7 AS BIGINT) AS ngame_df07, CAST(g14 AS BIGINT) AS ngame_df14,
  CAST(g30 AS BIGINT) AS ngame_df30, CAST(gh AS BIGINT) AS ngame_hist,
  CAST(p0 AS BIGINT) AS nprod_df0, CAST(p7 AS BIGINT) AS nprod_df07, CAST(p14 AS BIGINT) AS nprod_df14,
  CAST(p30 AS BIGINT) AS nprod_df30, CAST(ph AS BIGINT) AS nprod_hist,
  CASE WHEN g30 > 0 THEN g7::DOUBLE / g30::DOUBLE ELSE 0.0 END AS ngame_df07to30
FROM c
