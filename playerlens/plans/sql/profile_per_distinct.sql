-- Lifetime amount per distinct game and per distinct product played.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
), p AS (
  SELECT playerid, customerid, clientid,
    sum(CASE WHEN play THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w,
    sum(CASE WHEN play THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v,
    count(DISTINCT CASE WHEN play THEN objgameid END) AS g,
    count(DISTINCT CASE WHEN play THEN objprod END) AS r
  FROM a GROUP BY playerid, customerid, clientid
)
SELECT playerid, customerid, clientid,
  CASE WHEN g > 0 THEN w::DOUBLE / g ELSE 0.0 END AS wagConvHist_byGameId,
  CASE WHEN r > 0 THEN w::DOUBLE / r ELSE 0.0 END AS wagConvHist_byProd,
  CASE WHEN g > 0 THEN v::DOUBLE / g ELSE 0.0 END AS winConvHist_byGameId,
  CASE WHEN r > 0 THEN v::DOUBLE / r ELSE 0.0 END AS winConvHist_byProd
FROM p
