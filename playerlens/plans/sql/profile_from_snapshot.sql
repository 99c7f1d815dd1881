-- Lifetime and trailing totals and trailing ratios re-aggregated from the snapshot.
WITH s AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM player_profile
), p AS (
  SELECT playerid, customerid, clientid,
    sum(CASE WHEN play THEN coalesce(waghistconv, 0) ELSE 0 END) AS wh,
    sum(CASE WHEN play THEN coalesce(winhistconv, 0) ELSE 0 END) AS vh,
    sum(CASE WHEN play THEN coalesce(wagd0conv, 0) ELSE 0 END) AS w0,
    sum(CASE WHEN play THEN coalesce(wagd1conv, 0) ELSE 0 END) AS w1,
    sum(CASE WHEN play THEN coalesce(wagd7conv, 0) ELSE 0 END) AS w7,
    sum(CASE WHEN play THEN coalesce(wagd30conv, 0) ELSE 0 END) AS w30,
    sum(CASE WHEN play THEN coalesce(wind0conv, 0) ELSE 0 END) AS v0,
    sum(CASE WHEN play THEN coalesce(wind1conv, 0) ELSE 0 END) AS v1,
    sum(CASE WHEN play THEN coalesce(wind7conv, 0) ELSE 0 END) AS v7,
    sum(CASE WHEN play THEN coalesce(wind30conv, 0) ELSE 0 END) AS v30
  FROM s GROUP BY playerid, customerid, clientid
)
SELECT playerid, customerid, clientid,
  CAST(wh AS DECIMAL(38,2)) AS wagConv_hist, CAST(vh AS DECIMAL(38,2)) AS winConv_hist,
  CAST(w0 AS DECIMAL(38,2)) AS wagConv_d0, CAST(w1 AS DECIMAL(38,2)) AS wagConv_d01,
  CAST(w7 AS DECIMAL(38,2)) AS wagConv_d07, CAST(w30 AS DECIMAL(38,2)) AS wagConv_d30,
  CAST(v0 AS DECIMAL(38,2)) AS winConv_d0, CAST(v1 AS DECIMAL(38,2)) AS winConv_d01,
  CAST(v7 AS DECIMAL(38,2)) AS winConv_d07, CAST(v30 AS DECIMAL(38,2)) AS winConv_d30,
  CASE WHEN w7 > 0 THEN w0::DOUBLE / w7::DOUBLE ELSE 0.0 END AS wagConv_d0to07,
  CASE WHEN w30 > 0 THEN w7::DOUBLE / w30::DOUBLE ELSE 0.0 END AS wagConv_d07to30,
  CASE WHEN v7 > 0 THEN v0::DOUBLE / v7::DOUBLE ELSE 0.0 END AS winConv_d0to07,
  CASE WHEN v30 > 0 THEN v7::DOUBLE / v30::DOUBLE ELSE 0.0 END AS winConv_d07to30
FROM p
