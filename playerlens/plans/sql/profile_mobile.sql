-- Mobile-channel wagers and wins: first days, last 7 and 30 days, lifetime.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AND coalesce(wherechannel = 'Mobile', false) AS pm
  FROM daily_action
)
SELECT playerid, customerid, clientid,
  CAST(sum(CASE WHEN pm AND playerseniority <= 7 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConvMob_df07,
  CAST(sum(CASE WHEN pm AND playerseniority <= 14 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConvMob_df14,
  CAST(sum(CASE WHEN pm AND playerseniority <= 30 THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConvMob_df30,
  CAST(sum(CASE WHEN pm AND day > DATE '2025-06-23' AND day <= DATE '2025-06-30' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConvMob_d07,
  CAST(sum(CASE WHEN pm AND day > DATE '2025-05-31' AND day <= DATE '2025-06-30' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConvMob_d30,
  CAST(sum(CASE WHEN pm THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagConvMob_hist,
  CAST(sum(CASE WHEN pm AND playerseniority <= 7 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS winConvMob_df07,
  CAST(sum(CASE WHEN pm AND playerseniority <= 14 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS winConvMob_df14,
  CAST(sum(CASE WHEN pm AND playerseniority <= 30 THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS winConvMob_df30,
  CAST(sum(CASE WHEN pm AND day > DATE '2025-06-23' AND day <= DATE '2025-06-30' THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS winConvMob_d07,
  CAST(sum(CASE WHEN pm AND day > DATE '2025-05-31' AND day <= DATE '2025-06-30' THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS winConvMob_d30,
  CAST(sum(CASE WHEN pm THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS winConvMob_hist
FROM a
GROUP BY playerid, customerid, clientid
