-- Mobile totals and mobile shares from the snapshot.
WITH s AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play,
    coalesce(channel = 'Mobile', false) AS mob
  FROM player_profile
), p AS (
  SELECT playerid, customerid, clientid,
    sum(CASE WHEN play AND mob THEN coalesce(wagd7conv, 0) ELSE 0 END) AS wm7,
    sum(CASE WHEN play AND mob THEN coalesce(wagd30conv, 0) ELSE 0 END) AS wm30,
    sum(CASE WHEN play AND mob THEN coalesce(waghistconv, 0) ELSE 0 END) AS wmh,
    sum(CASE WHEN play THEN coalesce(wagd7conv, 0) ELSE 0 END) AS w7,
    sum(CASE WHEN play THEN coalesce(wagd30conv, 0) ELSE 0 END) AS w30,
    sum(CASE WHEN play THEN coalesce(waghistconv, 0) ELSE 0 END) AS wh,
    sum(CASE WHEN play AND mob THEN coalesce(wind7conv, 0) ELSE 0 END) AS vm7,
    sum(CASE WHEN play AND mob THEN coalesce(wind30conv, 0) ELSE 0 END) AS vm30,
    sum(CASE WHEN play AND mob THEN coalesce(winhistconv, 0) ELSE 0 END) AS vmh,
    sum(CASE WHEN play THEN coalesce(wind7conv, 0) ELSE 0 END) AS v7,
    sum(CASE WHEN play THEN coalesce(wind30conv, 0) ELSE 0 END) AS v30,
    sum(CASE WHEN play THEN coalesce(winhistconv, 0) ELSE 0 END) AS vh
  FROM s GROUP BY playerid, customerid, clientid
)
SELECT playerid, customerid, clientid,
  CAST(wm7 AS DECIMAL(38,2)) AS wagConvMob_d07, CAST(wm30 AS DECIMAL(38,2)) AS wagConvMob_d30,
  CAST(wmh AS DECIMAL(38,2)) AS wagConvMob_hist, CAST(vm7 AS DECIMAL(38,2)) AS winConvMob_d07,
  CAST(vm30 AS DECIMAL(38,2)) AS winConvMob_d30, CAST(vmh AS DECIMAL(38,2)) AS winConvMob_hist,
  CASE WHEN wm30 > 0 THEN wm7::DOUBLE / wm30::DOUBLE ELSE 0.0 END AS wagConvMob_d07to30,
  CASE WHEN w7 > 0 THEN wm7::DOUBLE / w7::DOUBLE ELSE 0.0 END AS wagConvMobRatio_d07,
  CASE WHEN w30 > 0 THEN wm30::DOUBLE / w30::DOUBLE ELSE 0.0 END AS wagConvMobRatio_d30,
  CASE WHEN wh > 0 THEN wmh::DOUBLE / wh::DOUBLE ELSE 0.0 END AS wagConvMobRatio_hist,
  CASE WHEN vm30 > 0 THEN vm7::DOUBLE / vm30::DOUBLE ELSE 0.0 END AS winConvMob_d07to30,
  CASE WHEN v7 > 0 THEN vm7::DOUBLE / v7::DOUBLE ELSE 0.0 END AS winConvMobRatio_d07,
  CASE WHEN v30 > 0 THEN vm30::DOUBLE / v30::DOUBLE ELSE 0.0 END AS winConvMobRatio_d30,
  CASE WHEN vh > 0 THEN vmh::DOUBLE / vh::DOUBLE ELSE 0.0 END AS winConvMobRatio_hist
FROM p
