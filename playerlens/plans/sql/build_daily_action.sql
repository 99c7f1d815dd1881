-- Action facts from clean events: UTC day, seniority and days between plays.
WITH v AS (
  SELECT * FROM action_events
  WHERE playerid IS NOT NULL AND event_ts IS NOT NULL AND event_ts <= ingest_ts
), c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY ingest_ts DESC, amount DESC NULLS LAST, win DESC NULLS LAST, type DESC NULLS LAST,
        channel DESC NULLS LAST, gameid DESC NULLS LAST, detail DESC NULLS LAST,
        event_ts DESC NULLS LAST, playerid DESC NULLS LAST, customerid DESC NULLS LAST, clientid DESC NULLS LAST,
        gametype DESC NULLS LAST, prod DESC NULLS LAST) AS rn
    FROM v) WHERE rn = 1
), a AS (
  SELECT playerid, customerid, clientid, event_id, CAST(timezone('UTC', event_ts) AS DATE) AS day, type,
    channel AS wherechannel, gameid AS objgameid, prod AS objprod, gametype, amount AS magnvalconv, win AS magnwinconv,
    coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play
  FROM c
)
SELECT playerid, customerid, clientid, event_id, day, type, wherechannel, objgameid, objprod, gametype,
  magnvalconv, magnwinconv,
  CAST(date_diff('day', min(day) OVER (PARTITION BY playerid, customerid, clientid), day) AS INTEGER) AS playerseniority,
  CASE WHEN play THEN CAST(date_diff('day', max(CASE WHEN play THEN day END) OVER (
    PARTITION BY playerid, customerid, clientid ORDER BY day
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING), day) AS INTEGER) END AS playerd2play,
  CASE WHEN play AND objgameid IS NOT NULL THEN CAST(date_diff('day', max(CASE WHEN play THEN day END) OVER (
    PARTITION BY playerid, customerid, clientid, objgameid ORDER BY day
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING), day) AS INTEGER) END AS playerd2playgame,
  CASE WHEN play AND gametype IS NOT NULL THEN CAST(date_diff('day', max(CASE WHEN play THEN day END) OVER (
    PARTITION BY playerid, customerid, clientid, gametype ORDER BY day
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING), day) AS INTEGER) END AS playerd2playgametype
FROM a
