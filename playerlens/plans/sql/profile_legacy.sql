-- Core KPIs under the older conventions.
SELECT playerid, customerid, clientid,
  CAST(sum(CASE WHEN upper(type) IN ('WAGER', 'SESSION') AND playerseniority < 7 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConv_df07,
  CAST(sum(CASE WHEN upper(type) IN ('WAGER', 'SESSION') THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS winConv_hist,
  CAST(sum(CASE WHEN upper(type) IN ('WAGER', 'SESSION') AND wherechannel <> 'Internet' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConvMob_hist,
  CAST(count(DISTINCT day) AS BIGINT) AS nday_hist,
  count(DISTINCT CASE WHEN playerseniority < 7 THEN day END) / 7.0::DOUBLE AS retRatio_df07
FROM daily_action
GROUP BY playerid, customerid, clientid
