-- Core running KPIs under the older conventions.
WITH d AS (
  SELECT playerid, customerid, clientid, day,
    sum(CASE WHEN upper(type) IN ('WAGER', 'SESSION') AND playerseniority < 7 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w7,
    sum(CASE WHEN upper(type) IN ('WAGER', 'SESSION') THEN coalesce(magnwinconv, 0) ELSE 0 END) AS v,
    sum(CASE WHEN upper(type) IN ('WAGER', 'SESSION') AND wherechannel <> 'Internet' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS wm
  FROM daily_action GROUP BY playerid, customerid, clientid, day
)
SELECT playerid, customerid, clientid, day,
  CAST(sum(w7) OVER cum AS DECIMAL(28,2)) AS wagConv_df07,
  CAST(sum(v) OVER cum AS DECIMAL(28,2)) AS winConv_hist,
  CAST(sum(wm) OVER cum AS DECIMAL(28,2)) AS wagConvMob_hist,
  CAST(count(*) OVER cum AS BIGINT) AS nday_hist
FROM d
WINDOW cum AS (PARTITION BY playerid, customerid, clientid ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
