-- Deposits, the next play after them and the next withdrawal after that, within 168 hours.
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
), d AS (
  SELECT d.*, (SELECT min(p.event_ts) FROM latest p WHERE p.play AND p.event_ts > d.event_ts
    AND (d.playerid, d.customerid, d.clientid) = (p.playerid, p.customerid, p.clientid)) AS play_ts
  FROM latest d WHERE upper(type) = 'DEPOSIT'
), w AS (
  SELECT d.*, (SELECT min({'ts': w.event_ts, 'id': w.event_id}) FROM latest w WHERE upper(w.type) = 'WITHDRAWAL' AND w.event_ts > d.play_ts
    AND (d.playerid, d.customerid, d.clientid) = (w.playerid, w.customerid, w.clientid)).id AS out
  FROM d
)
SELECT d.playerid, d.customerid, d.clientid, d.event_id, timezone('UTC', d.event_ts) AS deposit_ts, d.amount AS deposited,
  o.event_id AS withdrawal_id, timezone('UTC', o.event_ts) AS withdrawal_ts, o.amount AS withdrawn,
  CAST(coalesce(sum(p.amount), 0) AS DECIMAL(28,2)) AS wagered
FROM w d JOIN latest o ON o.event_id = d.out AND o.event_ts <= d.event_ts + INTERVAL 168 HOUR
LEFT JOIN latest p ON p.play AND p.event_ts > d.event_ts AND p.event_ts < o.event_ts
  AND (d.playerid, d.customerid, d.clientid) = (p.playerid, p.customerid, p.clientid)
GROUP BY ALL
