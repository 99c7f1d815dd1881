-- Shorter over longer first-days totals; 0 unless the longer one is positive.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
), p AS (
  SELECT playerid, customerid, clientid,
    sum(CASE WHEN play AND playerseniority = 0 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w0,
    sum(CASE WHEN play AND playerseniority <= 7 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w7,
    sum(CASE WHEN play AND playerseniority <= 14 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w14,
    sum(CASE WHEN play AND playerseniority <= 30 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w30,
    sum(CASE WHEN play AND playerseniority = 0 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v0,
    sum(CASE WHEN play AND playerseniority <= 7 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v7,
    sum(CASE WHEN play AND playerseniority <= 14 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v14,
    sum(CASE WHEN play AND playerseniority <= 30 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v30
  FROM a GROUP BY playerid, customerid, clientid
)
SELECT playerid, customerid, clientid,
  CASE WHEN w7 > 0 THEN w0::DOUBLE / w7::DOUBLE ELSE 0.0 END AS wagConv_df0to07,
  CASE WHEN w14 > 0 THEN w7::DOUBLE / w14::DOUBLE ELSE 0.0 END AS wagConv_df07to14,
  CASE WHEN w30 > 0 THEN w7::DOUBLE / w30::DOUBLE ELSE 0.0 END AS wagConv_df07to30,
  CASE WHEN v7 > 0 THEN v0::DOUBLE / v7::DOUBLE ELSE 0.0 END AS winConv_df0to07,
  CASE WHEN v14 > 0 THEN v7::DOUBLE / v14::DOUBLE ELSE 0.0 END AS winConv_df07to14,
  CASE WHEN v30 > 0 THEN v7::DOUBLE / v30::DOUBLE ELSE 0.0 END AS winConv_df07to30
FROM p
