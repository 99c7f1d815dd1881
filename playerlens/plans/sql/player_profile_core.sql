-- First-week wager, lifetime wager, active days and retention per player.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
)
SELECT playerid, customerid, clientid,
  CAST(sum(CASE WHEN play AND playerseniority <= 7 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConv_df07,
  CAST(sum(CASE WHEN play THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConv_hist,
  CAST(count(DISTINCT CASE WHEN play THEN day END) AS BIGINT) AS nday_hist,
  CAST(count(DISTINCT CASE WHEN play THEN day END) AS DOUBLE)
    / CAST(max(CASE WHEN play THEN playerseniority END) + 1 AS DOUBLE) AS retRatio_hist
FROM a
GROUP BY playerid, customerid, clientid
