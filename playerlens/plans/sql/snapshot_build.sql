-- Snapshot as of 2025-06-30 per player, type, channel, product and game; all types.
SELECT playerid, customerid, clientid, type, wherechannel AS channel, objprod AS prod, objgameid AS gameid,
  CAST(sum(coalesce(magnvalconv, 0)) AS DECIMAL(28,2)) AS waghistconv,
  CAST(sum(coalesce(magnwinconv, 0)) AS DECIMAL(28,2)) AS winhistconv,
  CAST(sum(CASE WHEN day = DATE '2025-06-30' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagd0conv,
  CAST(sum(CASE WHEN day >= DATE '2025-06-29' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagd1conv,
  CAST(sum(CASE WHEN day > DATE '2025-06-23' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagd7conv,
  CAST(sum(CASE WHEN day > DATE '2025-05-31' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wagd30conv,
  CAST(sum(CASE WHEN day = DATE '2025-06-30' THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wind0conv,
  CAST(sum(CASE WHEN day >= DATE '2025-06-29' THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wind1conv,
  CAST(sum(CASE WHEN day > DATE '2025-06-23' THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wind7conv,
  CAST(sum(CASE WHEN day > DATE '2025-05-31' THEN coalesce(magnwinconv, 0) ELSE 0 END) AS DECIMAL(28,2)) AS wind30conv
FROM daily_action
WHERE day <= DATE '2025-06-30'
GROUP BY playerid, customerid, clientid, type, wherechannel, objprod, objgameid
