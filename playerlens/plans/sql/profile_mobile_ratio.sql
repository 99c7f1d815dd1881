-- Mobile horizon ratios and mobile share of all channels.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play,
    coalesce(wherechannel = 'Mobile', false) AS mob,
    day > DATE '2025-06-23' AND day <= DATE '2025-06-30' AS r7,
    day > DATE '2025-05-31' AND day <= DATE '2025-06-30' AS r30
  FROM daily_action
), p AS (
  SELECT playerid, customerid, clientid,
    sum(CASE WHEN play AND mob AND playerseniority <= 7 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS wm7f,
    sum(CASE WHEN play AND mob AND playerseniority <= 30 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS wm30f,
    sum(CASE WHEN play AND mob AND r7 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS wm7,
    sum(CASE WHEN play AND mob AND r30 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS wm30,
    sum(CASE WHEN play AND r7 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w7,
    sum(CASE WHEN play AND r30 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w30,
    sum(CASE WHEN play AND mob THEN coalesce(magnvalconv, 0) ELSE 0 END) AS wm,
    sum(CASE WHEN play THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w,
    sum(CASE WHEN play AND mob AND playerseniority <= 7 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS vm7f,
    sum(CASE WHEN play AND mob AND playerseniority <= 30 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS vm30f,
    sum(CASE WHEN play AND mob AND r7 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS vm7,
    sum(CASE WHEN play AND mob AND r30 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS vm30,
    sum(CASE WHEN play AND r7 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v7,
    sum(CASE WHEN play AND r30 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v30,
    sum(CASE WHEN play AND mob THEN coalesce(magnwinconv, 0) ELSE 0 END) AS vm,
    sum(CASE WHEN play THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v
  FROM a GROUP BY playerid, customerid, clientid
)
SELECT playerid, customerid, clientid,
  CASE WHEN wm30f > 0 THEN wm7f::DOUBLE / wm30f::DOUBLE ELSE 0.0 END AS wagConvMob_df07to30,
  CASE WHEN wm30 > 0 THEN wm7::DOUBLE / wm30::DOUBLE ELSE 0.0 END AS wagConvMob_d07to30,
  CASE WHEN w7 > 0 THEN wm7::DOUBLE / w7::DOUBLE ELSE 0.0 END AS wagConvMobRatio_d07,
  CASE WHEN w30 > 0 THEN wm30::DOUBLE / w30::DOUBLE ELSE 0.0 END AS wagConvMobRatio_d30,
  CASE WHEN w > 0 THEN wm::DOUBLE / w::DOUBLE ELSE 0.0 END AS wagConvMobRatio_hist,
  CASE WHEN w > 0 THEN wm::DOUBLE / w::DOUBLE ELSE 0.0 END AS wagConvHistMob_ratio,
  CASE WHEN vm30f > 0 THEN vm7f::DOUBLE / vm30f::DOUBLE ELSE 0.0 END AS winConvMob_df07to30,
  CASE WHEN vm30 > 0 THEN vm7::DOUBLE / vm30::DOUBLE ELSE 0.0 END AS winConvMob_d07to30,
  CASE WHEN v7 > 0 THEN vm7::DOUBLE / v7::DOUBLE ELSE 0.0 END AS winConvMobRatio_d07,
  CASE WHEN v30 > 0 THEN vm30::DOUBLE / v30::DOUBLE ELSE 0.0 END AS winConvMobRatio_d30,
  CASE WHEN v > 0 THEN vm::DOUBLE / v::DOUBLE ELSE 0.0 END AS winConvMobRatio_hist,
  CASE WHEN v > 0 THEN vm::DOUBLE / v::DOUBLE ELSE 0.0 END AS winConvHistMob_ratio
FROM p
