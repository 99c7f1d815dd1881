-- Per brand and day with play: active players, wagered, won and revenue.
WITH p AS (
  SELECT * FROM daily_action WHERE upper(type) IN ('WAGER', 'WINNING', 'SESSION')
)
SELECT clientid, day,
  CAST(count(DISTINCT (playerid, customerid)) AS BIGINT) AS active_players,
  CAST(sum(coalesce(magnvalconv, 0)) AS DECIMAL(28,2)) AS wagered,
  CAST(sum(coalesce(magnwinconv, 0)) AS DECIMAL(28,2)) AS won,
  CAST(sum(coalesce(magnvalconv, 0)) - sum(coalesce(magnwinconv, 0)) AS DECIMAL(28,2)) AS ggr
FROM p
GROUP BY clientid, day
