-- Brand-day revenue from the first delivery and from both, with what changed by event.
WITH v AS (
  SELECT *, true AS first_delivery FROM action_events
  UNION ALL BY NAME SELECT *, false AS first_delivery FROM action_events_late
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingest_ts DESC, amount DESC NULLS LAST, win DESC NULLS LAST, type DESC NULLS LAST,
      channel DESC NULLS LAST, gameid DESC NULLS LAST, detail DESC NULLS LAST,
      event_ts DESC NULLS LAST, playerid DESC NULLS LAST, customerid DESC NULLS LAST, clientid DESC NULLS LAST,
      gametype DESC NULLS LAST, prod DESC NULLS LAST) AS now,
    row_number() OVER (
    PARTITION BY event_id, first_delivery
    ORDER BY ingest_ts DESC, amount DESC NULLS LAST, win DESC NULLS LAST, type DESC NULLS LAST,
      channel DESC NULLS LAST, gameid DESC NULLS LAST, detail DESC NULLS LAST,
      event_ts DESC NULLS LAST, playerid DESC NULLS LAST, customerid DESC NULLS LAST, clientid DESC NULLS LAST,
      gametype DESC NULLS LAST, prod DESC NULLS LAST) AS within
  FROM v WHERE playerid IS NOT NULL AND event_ts IS NOT NULL AND event_ts <= ingest_ts
), play AS (
  SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS day, coalesce(amount, 0) - coalesce(win, 0) AS ggr
  FROM ranked WHERE upper(type) IN ('WAGER', 'WINNING', 'SESSION')
), a AS (SELECT * FROM play WHERE first_delivery AND within = 1
), b AS (SELECT * FROM play WHERE now = 1
), j AS (
  SELECT coalesce(a.clientid, b.clientid) AS clientid, coalesce(a.day, b.day) AS day, a.ggr AS old, b.ggr AS new,
    a.event_id IS NULL AS came, b.event_id IS NULL AS went,
    a.amount IS DISTINCT FROM b.amount OR a.win IS DISTINCT FROM b.win AS differs
  FROM a FULL JOIN b ON a.event_id = b.event_id AND a.clientid = b.clientid AND a.day = b.day
)
SELECT clientid, day,
  CAST(coalesce(sum(old), 0) AS DECIMAL(28,2)) AS ggr_first, CAST(coalesce(sum(new), 0) AS DECIMAL(28,2)) AS ggr_now,
  count(*) FILTER (came) AS n_in, CAST(coalesce(sum(new) FILTER (came), 0) AS DECIMAL(28,2)) AS ggr_in,
  count(*) FILTER (went) AS n_out, CAST(coalesce(sum(old) FILTER (went), 0) AS DECIMAL(28,2)) AS ggr_out,
  count(*) FILTER (NOT came AND NOT went AND differs) AS n_revised,
  CAST(coalesce(sum(new - old) FILTER (NOT came AND NOT went AND differs), 0) AS DECIMAL(28,2)) AS ggr_revised
FROM j GROUP BY clientid, day
