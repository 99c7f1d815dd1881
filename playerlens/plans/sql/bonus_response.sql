-- Stakes and revenue in the 168 hours before and after each bonus.
WITH latest AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play
  FROM action_events
  WHERE playerid IS NOT NULL AND event_ts IS NOT NULL AND event_ts <= ingest_ts
  QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingest_ts DESC, amount DESC NULLS LAST, win DESC NULLS LAST, type DESC NULLS LAST,
      channel DESC NULLS LAST, gameid DESC NULLS LAST, detail DESC NULLS LAST,
      event_ts DESC NULLS LAST, playerid DESC NULLS LAST, customerid DESC NULLS LAST, clientid DESC NULLS LAST,
      gametype DESC NULLS LAST, prod DESC NULLS LAST) = 1
), near AS (
  SELECT b.event_id AS bonus, e.*, e.event_ts < b.event_ts AS before, e.event_ts > b.event_ts AS after,
    coalesce(e.amount, 0) - coalesce(e.win, 0) AS ggr
  FROM latest b JOIN latest e ON (b.playerid, b.customerid, b.clientid) = (e.playerid, e.customerid, e.clientid)
    AND e.event_ts BETWEEN b.event_ts - INTERVAL 168 HOUR AND b.event_ts + INTERVAL 168 HOUR
  WHERE upper(b.type) = 'BONUS'
)
SELECT b.playerid, b.customerid, b.clientid, b.event_id, timezone('UTC', b.event_ts) AS bonus_ts,
  CAST(coalesce(sum(n.amount) FILTER (n.play AND before), 0) AS DECIMAL(28,2)) AS wagered_before,
  CAST(coalesce(sum(n.amount) FILTER (n.play AND after), 0) AS DECIMAL(28,2)) AS wagered_after,
  CAST(coalesce(sum(ggr) FILTER (n.play AND before), 0) AS DECIMAL(28,2)) AS ggr_before,
  CAST(coalesce(sum(ggr) FILTER (n.play AND after), 0) AS DECIMAL(28,2)) AS ggr_after,
  count(*) FILTER (upper(n.type) = 'BONUS' AND after) AS other_bonuses
FROM latest b LEFT JOIN near n ON n.bonus = b.event_id
WHERE upper(b.type) = 'BONUS'
GROUP BY ALL
