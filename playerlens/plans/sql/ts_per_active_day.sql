-- Running amount per play day, overall and in the first 7, 14, 30 days.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
), d AS (
  SELECT playerid, customerid, clientid, day,
    sum(CASE WHEN play AND playerseniority <= 7 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w7,
    sum(CASE WHEN play AND playerseniority <= 14 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w14,
    sum(CASE WHEN play AND playerseniority <= 30 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w30,
    sum(CASE WHEN play THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w,
    sum(CASE WHEN play AND playerseniority <= 7 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v7,
    sum(CASE WHEN play AND playerseniority <= 14 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v14,
    sum(CASE WHEN play AND playerseniority <= 30 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v30,
    sum(CASE WHEN play THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v,
    max(CASE WHEN play AND playerseniority <= 7 THEN 1 ELSE 0 END) AS p7,
    max(CASE WHEN play AND playerseniority <= 14 THEN 1 ELSE 0 END) AS p14,
    max(CASE WHEN play AND playerseniority <= 30 THEN 1 ELSE 0 END) AS p30,
    max(CASE WHEN play THEN 1 ELSE 0 END) AS p
  FROM a GROUP BY playerid, customerid, clientid, day
), c AS (
  SELECT playerid, customerid, clientid, day,
    sum(w7) OVER cum AS w7, sum(w14) OVER cum AS w14, sum(w30) OVER cum AS w30, sum(w) OVER cum AS w,
    sum(v7) OVER cum AS v7, sum(v14) OVER cum AS v14, sum(v30) OVER cum AS v30, sum(v) OVER cum AS v,
    sum(p7) OVER cum AS p7, sum(p14) OVER cum AS p14, sum(p30) OVER cum AS p30, sum(p) OVER cum AS p
  FROM d
  WINDOW cum AS (PARTITION BY playerid, customerid, clientid ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT playerid, customerid, clientid, day,
  CASE WHEN p7 > 0 THEN w7::DOUBLE / p7 ELSE 0.0 END AS wagConv_byActDay_df07,
  CASE WHEN p14 > 0 THEN w14::DOUBLE / p14 ELSE 0.0 END AS wagConv_byActDay_df14,
  CASE WHEN p30 > 0 THEN w30::DOUBLE / p30 ELSE 0.0 END AS wagConv_byActDay_df30,
  CASE WHEN p > 0 THEN w::DOUBLE / p ELSE 0.0 END AS wagConvHist_byActDay,
  CASE WHEN p7 > 0 THEN v7::DOUBLE / p7 ELSE 0.0 END AS winConv_byActDay_df07,
  CASE WHEN p14 > 0 THEN v14::DOUBLE / p14 ELSE 0.0 END AS winConv_byActDay_df14,
  CASE WHEN p30 > 0 THEN v30::DOUBLE / p30 ELSE 0.0 END AS winConv_byActDay_df30,
  CASE WHEN p > 0 THEN v::DOUBLE / p ELSE 0.0 END AS winConvHist_byActDay
FROM c
