-- Amount per play row naming a game or a product.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
), p AS (
  SELECT playerid, customerid, clientid,
    sum(CASE WHEN play THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w,
    sum(CASE WHEN play AND playerseniority <= 7 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w7,
    sum(CASE WHEN play AND playerseniority <= 30 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w30,
    sum(CASE WHEN play THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v,
    sum(CASE WHEN play AND playerseniority <= 7 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v7,
    sum(CASE WHEN play AND playerseniority <= 30 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v30,
    count(CASE WHEN play THEN objgameid END) AS g,
    count(CASE WHEN play AND playerseniority <= 7 THEN objgameid END) AS g7,
    count(CASE WHEN play AND playerseniority <= 30 THEN objgameid END) AS g30,
    count(CASE WHEN play THEN objprod END) AS r,
    count(CASE WHEN play AND playerseniority <= 7 THEN objprod END) AS r7,
    count(CASE WHEN play AND playerseniority <= 30 THEN objprod END) AS r30
  FROM a GROUP BY playerid, customerid, clientid
)
SELECT playerid, customerid, clientid,
  CASE WHEN g > 0 THEN w::DOUBLE / g ELSE 0.0 END AS avgDayWagConvHist_byGameId,
  CASE WHEN g7 > 0 THEN w7::DOUBLE / g7 ELSE 0.0 END AS avgDayWagConv_df07_byGameId,
  CASE WHEN g30 > 0 THEN w30::DOUBLE / g30 ELSE 0.0 END AS avgDayWagConv_df30_byGameId,
  CASE WHEN r > 0 THEN w::DOUBLE / r ELSE 0.0 END AS avgDayWagConvHist_byProd,
  CASE WHEN r7 > 0 THEN w7::DOUBLE / r7 ELSE 0.0 END AS avgDayWagConv_df07_byProd,
  CASE WHEN r30 > 0 THEN w30::DOUBLE / r30 ELSE 0.0 END AS avgDayWagConv_df30_byProd,
  CASE WHEN g > 0 THEN v::DOUBLE / g ELSE 0.0 END AS avgDayWinConvHist_byGameId,
  CASE WHEN g7 > 0 THEN v7::DOUBLE / g7 ELSE 0.0 END AS avgDayWinConv_df07_byGameId,
  CASE WHEN g30 > 0 THEN v30::DOUBLE / g30 ELSE 0.0 END AS avgDayWinConv_df30_byGameId,
  CASE WHEN r > 0 THEN v::DOUBLE / r ELSE 0.0 END AS avgDayWinConvHist_byProd,
  CASE WHEN r7 > 0 THEN v7::DOUBLE / r7 ELSE 0.0 END AS avgDayWinConv_df07_byProd,
  CASE WHEN r30 > 0 THEN v30::DOUBLE / r30 ELSE 0.0 END AS avgDayWinConv_df30_byProd
FROM p
