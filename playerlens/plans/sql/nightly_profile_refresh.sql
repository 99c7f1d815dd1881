-- Profile straight from the latest valid version of every event of both deliveries.
WITH v AS (
  SELECT * FROM (SELECT * FROM action_events UNION ALL BY NAME SELECT * FROM action_events_late)
  WHERE playerid IS NOT NULL AND event_ts IS NOT NULL AND event_ts <= ingest_ts
), latest AS (
  SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS day,
    coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play
  FROM v
  QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingest_ts DESC, amount DESC NULLS LAST, win DESC NULLS LAST, type DESC NULLS LAST,
      channel DESC NULLS LAST, gameid DESC NULLS LAST, detail DESC NULLS LAST,
      event_ts DESC NULLS LAST, playerid DESC NULLS LAST, customerid DESC NULLS LAST, clientid DESC NULLS LAST,
      gametype DESC NULLS LAST, prod DESC NULLS LAST) = 1
), gaps AS (
  SELECT playerid, customerid, clientid, avg(gap) AS d2Play_hist FROM (
    SELECT *, date_diff('day', lag(day) OVER (PARTITION BY playerid, customerid, clientid ORDER BY day), day) AS gap
    FROM (SELECT DISTINCT playerid, customerid, clientid, day FROM latest WHERE play AND day <= DATE '2025-06-30'))
  GROUP BY ALL
), p AS (
  SELECT playerid, customerid, clientid,
    CAST(coalesce(sum(amount) FILTER (play), 0) AS DECIMAL(28,2)) AS wagConv_hist,
    CAST(coalesce(sum(win) FILTER (play), 0) AS DECIMAL(28,2)) AS winConv_hist,
    CAST(coalesce(sum(amount) FILTER (play AND day > DATE '2025-06-23'), 0) AS DECIMAL(28,2)) AS wagConv_d07,
    CAST(coalesce(sum(amount) FILTER (play AND day > DATE '2025-05-31'), 0) AS DECIMAL(28,2)) AS wagConv_d30,
    count(DISTINCT day) FILTER (play) AS nday_hist,
    max(day) FILTER (play) AS maxdate,
    min(day) AS first_day
  FROM latest WHERE day <= DATE '2025-06-30' GROUP BY ALL
)
SELECT playerid, customerid, clientid, wagConv_hist, winConv_hist, wagConv_d07, wagConv_d30, nday_hist,
  CAST(nday_hist AS DOUBLE) / (date_diff('day', first_day, maxdate) + 1) AS retRatio_hist, d2Play_hist, maxdate
FROM p LEFT JOIN gaps USING (playerid, customerid, clientid)
