-- Running wager and active days from Internet-channel rows only.
WITH d AS (
  SELECT playerid, customerid, clientid, day,
    sum(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN coalesce(magnvalconv, 0) ELSE 0 END) AS w,
    max(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN 1 ELSE 0 END) AS p
  FROM daily_action WHERE wherechannel = 'Internet'
  GROUP BY playerid, customerid, clientid, day
)
SELECT playerid, customerid, clientid, day,
  CAST(sum(w) OVER cum AS DECIMAL(28,2)) AS wagConv_hist,
  CAST(sum(p) OVER cum AS BIGINT) AS nday_hist
FROM d
WINDOW cum AS (PARTITION BY playerid, customerid, clientid ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
