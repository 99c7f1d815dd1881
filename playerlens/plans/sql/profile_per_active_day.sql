-- Amount per active play day, overall and in the first 7, 14, 30 days.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
), p AS (
  SELECT playerid, customerid, clientid,
    sum(CASE WHEN play AND playerseniority <= 7 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w7,
    sum(CASE WHEN play AND playerseniority <= 14 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w14,
    sum(CASE WHEN play AND playerseniority <= 30 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w30,
    sum(CASE WHEN play THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w,
    sum(CASE WHEN play AND playerseniority <= 7 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v7,
    sum(CASE WHEN play AND playerseniority <= 14 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v14,
    sum(CASE WHEN play AND playerseniority <= 30 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v30,
    sum(CASE WHEN play THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v,
    count(DISTINCT CASE WHEN play AND playerseniority <= 7 THEN day END) AS d7,
    count(DISTINCT CASE WHEN play AND playerseniority <= 14 THEN day END) AS d14,
    count(DISTINCT CASE WHEN play AND playerseniority <= 30 THEN day END) AS d30,
    count(DISTINCT CASE WHEN play THEN day END) AS d
  FROM a GROUP BY playerid, customerid, clientid
)
SELECT playerid, customerid, clientid,
  CASE WHEN d7 > 0 THEN w7::DOUBLE / d7::DOUBLE ELSE 0.0 END AS wagConv_byActDay_df07,
  CASE WHEN d14 > 0 THEN w14::DOUBLE / d14::DOUBLE ELSE 0.0 END AS wagConv_byActDay_df14,
  CASE WHEN d30 > 0 THEN w30::DOUBLE / d30::DOUBLE ELSE 0.0 END AS wagConv_byActDay_df30,
  CASE WHEN d > 0 THEN w::DOUBLE / d::DOUBLE ELSE 0.0 END AS wagConvHist_byActDay,
  CASE WHEN d7 > 0 THEN v7::DOUBLE / d7::DOUBLE ELSE 0.0 END AS winConv_byActDay_df07,
  CASE WHEN d14 > 0 THEN v14::DOUBLE / d14::DOUBLE ELSE 0.0 END AS winConv_byActDay_df14,
  CASE WHEN d30 > 0 THEN v30::DOUBLE / d30::DOUBLE ELSE 0.0 END AS winConv_byActDay_df30,
  CASE WHEN d > 0 THEN v::DOUBLE / d::DOUBLE ELSE 0.0 END AS winConvHist_byActDay
FROM p
