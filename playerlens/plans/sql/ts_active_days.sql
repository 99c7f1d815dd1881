-- Running count of play days, overall and in the first 7, 14, 30 days.
WITH d AS (
  SELECT playerid, customerid, clientid, day,
    max(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') AND playerseniority <= 7 THEN 1 ELSE 0 END) AS p7,
    max(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') AND playerseniority <= 14 THEN 1 ELSE 0 END) AS p14,
    max(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') AND playerseniority <= 30 THEN 1 ELSE 0 END) AS p30,
    max(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN 1 ELSE 0 END) AS p
  FROM daily_action GROUP BY playerid, customerid, clientid, day
)
SELECT playerid, customerid, clientid, day,
  CAST(sum(p7) OVER cum AS BIGINT) AS nday_df07, CAST(sum(p14) OVER cum AS BIGINT) AS nday_df14,
  CAST(sum(p30) OVER cum AS BIGINT) AS nday_df30, CAST(sum(p) OVER cum AS BIGINT) AS nday_hist
FROM d
WINDOW cum AS (PARTITION BY playerid, customerid, clientid ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
