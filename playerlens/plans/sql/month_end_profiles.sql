-- Each month end against every action: sums up to it, and the 30 days after it.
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
