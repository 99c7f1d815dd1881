-- Recent momentum up to 2025-06-30: last day over last 7, last 7 over last 30.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
), p AS (
  SELECT playerid, customerid, clientid,
    sum(CASE WHEN play AND day = DATE '2025-06-30' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w0,
    sum(CASE WHEN play AND day > DATE '2025-06-23' AND day <= DATE '2025-06-30' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w7,
    sum(CASE WHEN play AND day > DATE '2025-05-31' AND day <= DATE '2025-06-30' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w30,
    sum(CASE WHEN play AND day = DATE '2025-06-30' THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v0,
    sum(CASE WHEN play AND day > DATE '2025-06-23' AND day <= DATE '2025-06-30' THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v7,
    sum(CASE WHEN play AND day > DATE '2025-05-31' AND day <= DATE '2025-06-30' THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v30
  FROM a GROUP BY playerid, customerid, clientid
)
SELECT playerid, customerid, clientid,
  CASE WHEN w7 > 0 THEN w0::DOUBLE / w7::DOUBLE ELSE 0.0 END AS wagConv_d0to07,
  CASE WHEN w30 > 0 THEN w7::DOUBLE / w30::DOUBLE ELSE 0.0 END AS wagConv_d07to30,
  CASE WHEN v7 > 0 THEN v0::DOUBLE / v7::DOUBLE ELSE 0.0 END AS winConv_d0to07,
  CASE WHEN v30 > 0 THEN v7::DOUBLE / v30::DOUBLE ELSE 0.0 END AS winConv_d07to30
FROM p
