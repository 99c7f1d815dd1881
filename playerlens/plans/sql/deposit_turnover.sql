-- Play after each deposit, until the player's next one.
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
), d AS (SELECT * FROM latest WHERE upper(type) = 'DEPOSIT'
), p AS (
  SELECT p.*, (SELECT max({'ts': d.event_ts, 'id': d.event_id}) FROM d
    WHERE (d.playerid, d.customerid, d.clientid) = (p.playerid, p.customerid, p.clientid) AND d.event_ts <= p.event_ts).id AS deposit
  FROM latest p WHERE play
)
SELECT d.playerid, d.customerid, d.clientid, d.event_id, timezone('UTC', d.event_ts) AS deposit_ts, d.amount AS deposited,
  count(p.event_id) AS n_play, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(28,2)) AS wagered,
  CAST(coalesce(sum(p.win), 0) AS DECIMAL(28,2)) AS won, timezone('UTC', min(p.event_ts)) AS first_play_ts
FROM d LEFT JOIN p ON p.deposit = d.event_id
GROUP BY ALL
