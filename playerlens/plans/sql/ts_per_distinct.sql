-- Running lifetime amount per distinct game and product played so far.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
), d AS (
  SELECT playerid, customerid, clientid, day,
    sum(CASE WHEN play THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w,
    sum(CASE WHEN play THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v
  FROM a GROUP BY playerid, customerid, clientid, day
), c AS (
  SELECT playerid, customerid, clientid, day,
    sum(w) OVER cum AS w, sum(v) OVER cum AS v
  FROM d
  WINDOW cum AS (PARTITION BY playerid, customerid, clientid ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), n AS (
  SELECT d.playerid, d.customerid, d.clientid, d.day,
    count(DISTINCT x.objgameid) AS g, count(DISTINCT x.objprod) AS r
  FROM d LEFT JOIN a x
    ON x.playerid = d.playerid AND x.customerid = d.customerid AND x.clientid = d.clientid
   AND x.day <= d.day AND x.play
  GROUP BY d.playerid, d.customerid, d.clientid, d.day
)
SELECT c.playerid, c.customerid, c.clientid, c.day,
  CASE WHEN g > 0 THEN w::DOUBLE / g ELSE 0.0 END AS wagConvHist_byGameId,
  CASE WHEN r > 0 THEN w::DOUBLE / r ELSE 0.0 END AS wagConvHist_byProd,
  CASE WHEN g > 0 THEN v::DOUBLE / g ELSE 0.0 END AS winConvHist_byGameId,
  CASE WHEN r > 0 THEN v::DOUBLE / r ELSE 0.0 END AS winConvHist_byProd
FROM c JOIN n USING (playerid, customerid, clientid, day)
