-- Each month's players set against those of the month before and of all earlier months.
WITH m AS (
  SELECT DISTINCT playerid, customerid, clientid, CAST(date_trunc('month', day) AS DATE) AS month
  FROM daily_action WHERE upper(type) IN ('WAGER', 'WINNING', 'SESSION')
), firsts AS (
  SELECT playerid, customerid, clientid, min(month) AS first_month FROM m GROUP BY ALL
), now AS (
  SELECT m.clientid, m.month, count(*) AS active,
    count(*) FILTER (m.month = first_month) AS new_players,
    count(*) FILTER (p.month IS NOT NULL) AS retained,
    count(*) FILTER (p.month IS NULL AND m.month > first_month) AS returned
  FROM m JOIN firsts USING (playerid, customerid, clientid)
  LEFT JOIN m p ON p.playerid = m.playerid AND p.customerid = m.customerid AND p.clientid = m.clientid
    AND p.month = m.month - INTERVAL 1 MONTH
  GROUP BY ALL
), gone AS (
  SELECT m.clientid, CAST(m.month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS lapsed
  FROM m ANTI JOIN m n ON n.playerid = m.playerid AND n.customerid = m.customerid AND n.clientid = m.clientid
    AND n.month = m.month + INTERVAL 1 MONTH
  WHERE m.month < (SELECT max(month) FROM m)
  GROUP BY ALL
)
SELECT clientid, month, coalesce(active, 0) AS active, coalesce(new_players, 0) AS new_players,
  coalesce(retained, 0) AS retained, coalesce(returned, 0) AS returned, coalesce(lapsed, 0) AS lapsed
FROM now FULL JOIN gone USING (clientid, month)
