-- Distinct play days in the first 7, 14, 30 days and overall.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
)
SELECT playerid, customerid, clientid,
  CAST(count(DISTINCT CASE WHEN play AND playerseniority <= 7 THEN day END) AS BIGINT) AS nday_df07,
  CAST(count(DISTINCT CASE WHEN play AND playerseniority <= 14 THEN day END) AS BIGINT) AS nday_df14,
  CAST(count(DISTINCT CASE WHEN play AND playerseniority <= 30 THEN day END) AS BIGINT) AS nday_df30,
  CAST(count(DISTINCT CASE WHEN play THEN day END) AS BIGINT) AS nday_hist
FROM a
GROUP BY playerid, customerid, clientid
