-- Each KPI's distribution at month end beside the month before.
WITH profiles AS (
  WITH c AS (
    SELECT unnest([DATE '2025-01-31', DATE '2025-02-28', DATE '2025-03-31', DATE '2025-04-30', DATE '2025-05-31']) AS cutoff
  ), a AS (
    SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
  )
  SELECT cutoff, playerid, customerid, clientid,
    CAST(coalesce(sum(magnvalconv) FILTER (play AND day <= cutoff), 0) AS DECIMAL(28,2)) AS wagConv_hist,
    CAST(coalesce(sum(magnwinconv) FILTER (play AND day <= cutoff), 0) AS DECIMAL(28,2)) AS winConv_hist,
    CAST(coalesce(sum(magnvalconv) FILTER (play AND day <= cutoff AND day > cutoff - 7), 0) AS DECIMAL(28,2)) AS wagConv_d07,
    CAST(coalesce(sum(magnvalconv) FILTER (play AND day <= cutoff AND day > cutoff - 30), 0) AS DECIMAL(28,2)) AS wagConv_d30,
    count(DISTINCT day) FILTER (play AND day <= cutoff) AS nday_hist,
    max(day) FILTER (play AND day <= cutoff) AS maxdate,
    CAST(count(DISTINCT day) FILTER (play AND day <= cutoff) AS DOUBLE)
      / nullif(max(playerseniority) FILTER (play AND day <= cutoff) + 1, 0) AS retRatio_hist,
    CAST(count(*) FILTER (play AND day > cutoff AND day <= cutoff + 30) = 0 AS INTEGER) AS churned_next30,
    CAST(sum(magnvalconv - magnwinconv) FILTER (day > cutoff AND day <= cutoff + 30) AS DECIMAL(28,2)) AS ggr_next30
  FROM a CROSS JOIN c
  GROUP BY cutoff, playerid, customerid, clientid
  HAVING count(*) FILTER (play AND day <= cutoff) > 0
), cutoffs AS (
  SELECT *, lag(cutoff) OVER (ORDER BY cutoff) AS earlier
  FROM (VALUES (DATE '2025-01-31'), (DATE '2025-02-28'), (DATE '2025-03-31'), (DATE '2025-04-30'), (DATE '2025-05-31')) AS t(cutoff)
), long AS (
  SELECT 'wagConv_hist' AS kpi, cutoff, CAST(wagConv_hist AS DOUBLE) AS v FROM profiles
  UNION ALL
  SELECT 'winConv_hist' AS kpi, cutoff, CAST(winConv_hist AS DOUBLE) AS v FROM profiles
  UNION ALL
  SELECT 'wagConv_d07' AS kpi, cutoff, CAST(wagConv_d07 AS DOUBLE) AS v FROM profiles
  UNION ALL
  SELECT 'wagConv_d30' AS kpi, cutoff, CAST(wagConv_d30 AS DOUBLE) AS v FROM profiles
  UNION ALL
  SELECT 'nday_hist' AS kpi, cutoff, CAST(nday_hist AS DOUBLE) AS v FROM profiles
  UNION ALL
  SELECT 'retRatio_hist' AS kpi, cutoff, CAST(retRatio_hist AS DOUBLE) AS v FROM profiles
), names AS (
  SELECT unnest(['wagConv_hist', 'winConv_hist', 'wagConv_d07', 'wagConv_d30', 'nday_hist', 'retRatio_hist']) AS kpi
), pairs AS (SELECT kpi, cutoff, earlier FROM names, cutoffs WHERE earlier IS NOT NULL
), stats AS (
  SELECT kpi, cutoff, count(v) AS n, count(*) - count(v) AS nulls, avg(v) AS mean FROM long GROUP BY kpi, cutoff
), shares AS (
  SELECT p.kpi, p.cutoff, x.v,
    abs((SELECT avg(CASE WHEN l.v <= x.v THEN 1.0 ELSE 0.0 END) FROM long l WHERE l.kpi = p.kpi AND l.cutoff = p.cutoff AND l.v IS NOT NULL)
      - (SELECT avg(CASE WHEN l.v <= x.v THEN 1.0 ELSE 0.0 END) FROM long l WHERE l.kpi = p.kpi AND l.cutoff = p.earlier AND l.v IS NOT NULL)) AS gap
  FROM pairs p JOIN (SELECT DISTINCT kpi, cutoff, v FROM long WHERE v IS NOT NULL) x
    ON x.kpi = p.kpi AND x.cutoff IN (p.cutoff, p.earlier)
)
SELECT p.kpi, p.cutoff, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_now, coalesce(b.nulls, 0) AS nulls_before,
  coalesce(a.nulls, 0) AS nulls_now, b.mean AS mean_before, a.mean AS mean_now,
  (SELECT max(gap) FROM shares s WHERE s.kpi = p.kpi AND s.cutoff = p.cutoff) AS drift
FROM pairs p
LEFT JOIN stats a ON a.kpi = p.kpi AND a.cutoff = p.cutoff
LEFT JOIN stats b ON b.kpi = p.kpi AND b.cutoff = p.earlier
