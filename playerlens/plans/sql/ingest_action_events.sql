-- Clean events: valid rows only, one per event id, latest landing wins.
WITH v AS (
  SELECT * FROM action_events
  WHERE playerid IS NOT NULL AND event_ts IS NOT NULL AND event_ts <= ingest_ts
), r AS (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingest_ts DESC, amount DESC NULLS LAST, win DESC NULLS LAST, type DESC NULLS LAST,
      channel DESC NULLS LAST, gameid DESC NULLS LAST, detail DESC NULLS LAST,
      event_ts DESC NULLS LAST, playerid DESC NULLS LAST, customerid DESC NULLS LAST, clientid DESC NULLS LAST,
      gametype DESC NULLS LAST, prod DESC NULLS LAST) AS rn
  FROM v
)
SELECT event_id, timezone('UTC', event_ts) AS event_ts, timezone('UTC', ingest_ts) AS ingest_ts,
  playerid, customerid, clientid, type, channel, gameid, gametype, prod, amount, win, detail
FROM r WHERE rn = 1
