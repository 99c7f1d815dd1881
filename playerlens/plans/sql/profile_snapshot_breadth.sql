-- Distinct games and products in the snapshot, and lifetime amount per each.
WITH s AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM player_profile
), p AS (
  SELECT playerid, customerid, clientid,
    count(DISTINCT CASE WHEN play THEN gameid END) AS g,
    count(DISTINCT CASE WHEN play THEN prod END) AS r,
    sum(CASE WHEN play THEN coalesce(waghistconv, 0) ELSE 0 END) AS w,
    sum(CASE WHEN play THEN coalesce(winhistconv, 0) ELSE 0 END) AS v
  FROM s GROUP BY playerid, customerid, clientid
)
SELECT playerid, customerid, clientid, CAST(g AS BIGINT) AS ngame_hist, CAST(r AS BIGINT) AS nprod_hist,
  CASE WHEN g > 0 THEN w::DOUBLE / g ELSE 0.0 END AS wagConvHist_byGameId,
  CASE WHEN r > 0 THEN w::DOUBLE / r ELSE 0.0 END AS wagConvHist_byProd,
  CASE WHEN g > 0 THEN v::DOUBLE / g ELSE 0.0 END AS winConvHist_byGameId,
  CASE WHEN r > 0 THEN v::DOUBLE / r ELSE 0.0 END AS winConvHist_byProd
FROM p
