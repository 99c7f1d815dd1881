-- Revenue and active players for every subset of four dimensions.
WITH play AS (
  SELECT *, objprod AS product, wherechannel AS channel, CAST(date_trunc('week', day) AS DATE) AS week
  FROM daily_action WHERE upper(type) IN ('WAGER', 'WINNING', 'SESSION')
)
SELECT clientid, product, channel, week,
  grouping(clientid) = 1 AS all_clients, grouping(product) = 1 AS all_products,
  grouping(channel) = 1 AS all_channels, grouping(week) = 1 AS all_weeks,
  count(DISTINCT (playerid, customerid, clientid)) AS active_players,
  CAST(coalesce(sum(magnvalconv), 0) AS DECIMAL(28,2)) AS wagered, CAST(coalesce(sum(magnwinconv), 0) AS DECIMAL(28,2)) AS won,
  CAST(coalesce(sum(magnvalconv), 0) - coalesce(sum(magnwinconv), 0) AS DECIMAL(28,2)) AS ggr
FROM play GROUP BY CUBE (clientid, product, channel, week)
HAVING count(*) > 0
