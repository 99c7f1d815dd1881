-- Running and trailing mobile-channel totals per player-day.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AND coalesce(wherechannel = 'Mobile', false) AS pm
  FROM daily_action
), d AS (
  SELECT playerid, customerid, clientid, day,
    sum(CASE WHEN pm AND playerseniority <= 7 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w7f,
    sum(CASE WHEN pm AND playerseniority <= 14 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w14f,
    sum(CASE WHEN pm AND playerseniority <= 30 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w30f,
    sum(CASE WHEN pm THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w,
    sum(CASE WHEN pm AND playerseniority <= 7 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v7f,
    sum(CASE WHEN pm AND playerseniority <= 14 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v14f,
    sum(CASE WHEN pm AND playerseniority <= 30 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v30f,
    sum(CASE WHEN pm THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v
  FROM a GROUP BY playerid, customerid, clientid, day
)
SELECT playerid, customerid, clientid, day,
  CAST(sum(w7f) OVER cum AS DECIMAL(28,2)) AS wagConvMob_df07,
  CAST(sum(w14f) OVER cum AS DECIMAL(28,2)) AS wagConvMob_df14,
  CAST(sum(w30f) OVER cum AS DECIMAL(28,2)) AS wagConvMob_df30,
  CAST(sum(w) OVER (k ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS wagConvMob_d07,
  CAST(sum(w) OVER (k ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS wagConvMob_d30,
  CAST(sum(w) OVER cum AS DECIMAL(28,2)) AS wagConvMob_hist,
  CAST(sum(v7f) OVER cum AS DECIMAL(28,2)) AS winConvMob_df07,
  CAST(sum(v14f) OVER cum AS DECIMAL(28,2)) AS winConvMob_df14,
  CAST(sum(v30f) OVER cum AS DECIMAL(28,2)) AS winConvMob_df30,
  CAST(sum(v) OVER (k ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS winConvMob_d07,
  CAST(sum(v) OVER (k ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS winConvMob_d30,
  CAST(sum(v) OVER cum AS DECIMAL(28,2)) AS winConvMob_hist
FROM d
WINDOW k AS (PARTITION BY playerid, customerid, clientid ORDER BY day),
  cum AS (k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
