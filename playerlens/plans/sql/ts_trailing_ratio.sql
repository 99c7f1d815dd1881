-- Day over last-8-rows total, and last 8 over last 31 rows.
WITH d AS (
  SELECT playerid, customerid, clientid, day,
    sum(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w,
    sum(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v
  FROM daily_action GROUP BY playerid, customerid, clientid, day
), t AS (
  SELECT playerid, customerid, clientid, day, w, v,
    sum(w) OVER (k ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS w7,
    sum(w) OVER (k ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS w30,
    sum(v) OVER (k ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS v7,
    sum(v) OVER (k ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS v30
  FROM d WINDOW k AS (PARTITION BY playerid, customerid, clientid ORDER BY day)
)
SELECT playerid, customerid, clientid, day,
  CASE WHEN w7 > 0 THEN w::DOUBLE / w7::DOUBLE ELSE 0.0 END AS wagConv_d0to07,
  CASE WHEN w30 > 0 THEN w7::DOUBLE / w30::DOUBLE ELSE 0.0 END AS wagConv_d07to30,
  CASE WHEN v7 > 0 THEN v::DOUBLE / v7::DOUBLE ELSE 0.0 END AS winConv_d0to07,
  CASE WHEN v30 > 0 THEN v7::DOUBLE / v30::DOUBLE ELSE 0.0 END AS winConv_d07to30
FROM t
