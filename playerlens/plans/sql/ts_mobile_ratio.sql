-- Mobile horizon ratios and mobile share, running and over the last rows.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play,
    coalesce(wherechannel = 'Mobile', false) AS mob
  FROM daily_action
), d AS (
  SELECT playerid, customerid, clientid, day,
    sum(CASE WHEN play AND mob AND playerseniority <= 7 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS wm7f,
    sum(CASE WHEN play AND mob AND playerseniority <= 30 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS wm30f,
    sum(CASE WHEN play AND mob THEN coalesce(magnvalconv, 0) ELSE 0 END) AS wm,
    sum(CASE WHEN play THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w,
    sum(CASE WHEN play AND mob AND playerseniority <= 7 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS vm7f,
    sum(CASE WHEN play AND mob AND playerseniority <= 30 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS vm30f,
    sum(CASE WHEN play AND mob THEN coalesce(magnwinconv, 0) ELSE 0 END) AS vm,
    sum(CASE WHEN play THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v
  FROM a GROUP BY playerid, customerid, clientid, day
), t AS (
  SELECT playerid, customerid, clientid, day,
    sum(wm7f) OVER cum AS a1, sum(wm30f) OVER cum AS a2,
    sum(wm) OVER (k ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS wm7, sum(wm) OVER (k ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS wm30,
    sum(w) OVER (k ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS w7, sum(w) OVER (k ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS w30,
    sum(wm) OVER cum AS wmc, sum(w) OVER cum AS wc,
    sum(vm7f) OVER cum AS b1, sum(vm30f) OVER cum AS b2,
    sum(vm) OVER (k ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS vm7, sum(vm) OVER (k ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS vm30,
    sum(v) OVER (k ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS v7, sum(v) OVER (k ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS v30,
    sum(vm) OVER cum AS vmc, sum(v) OVER cum AS vc
  FROM d
  WINDOW k AS (PARTITION BY playerid, customerid, clientid ORDER BY day),
    cum AS (k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT playerid, customerid, clientid, day,
  CASE WHEN a2 > 0 THEN a1::DOUBLE / a2::DOUBLE ELSE 0.0 END AS wagConvMob_df07to30,
  CASE WHEN wm30 > 0 THEN wm7::DOUBLE / wm30::DOUBLE ELSE 0.0 END AS wagConvMob_d07to30,
  CASE WHEN w7 > 0 THEN wm7::DOUBLE / w7::DOUBLE ELSE 0.0 END AS wagConvMobRatio_d07,
  CASE WHEN w30 > 0 THEN wm30::DOUBLE / w30::DOUBLE ELSE 0.0 END AS wagConvMobRatio_d30,
  CASE WHEN wc > 0 THEN wmc::DOUBLE / wc::DOUBLE ELSE 0.0 END AS wagConvMobRatio_hist,
  CASE WHEN wc > 0 THEN wmc::DOUBLE / wc::DOUBLE ELSE 0.0 END AS wagConvHistMob_ratio,
  CASE WHEN b2 > 0 THEN b1::DOUBLE / b2::DOUBLE ELSE 0.0 END AS winConvMob_df07to30,
  CASE WHEN vm30 > 0 THEN vm7::DOUBLE / vm30::DOUBLE ELSE 0.0 END AS winConvMob_d07to30,
  CASE WHEN v7 > 0 THEN vm7::DOUBLE / v7::DOUBLE ELSE 0.0 END AS winConvMobRatio_d07,
  CASE WHEN v30 > 0 THEN vm30::DOUBLE / v30::DOUBLE ELSE 0.0 END AS winConvMobRatio_d30,
  CASE WHEN vc > 0 THEN vmc::DOUBLE / vc::DOUBLE ELSE 0.0 END AS winConvMobRatio_hist,
  CASE WHEN vc > 0 THEN vmc::DOUBLE / vc::DOUBLE ELSE 0.0 END AS winConvHistMob_ratio
FROM t
