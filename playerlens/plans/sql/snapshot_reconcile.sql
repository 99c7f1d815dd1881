-- Snapshot lifetime wager against actions up to 2025-06-30, with one-sided players flagged.
WITH s AS (
  SELECT playerid, customerid, clientid,
    sum(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN coalesce(waghistconv, 0) ELSE 0 END) AS sw
  FROM player_profile GROUP BY playerid, customerid, clientid
), a AS (
  SELECT playerid, customerid, clientid,
    sum(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') AND day <= DATE '2025-06-30' THEN coalesce(magnvalconv, 0) ELSE 0 END) AS aw
  FROM daily_action GROUP BY playerid, customerid, clientid
)
SELECT coalesce(s.playerid, a.playerid) AS playerid, coalesce(s.customerid, a.customerid) AS customerid,
  coalesce(s.clientid, a.clientid) AS clientid,
  CAST(sw AS DECIMAL(38,2)) AS snapshot_wag, CAST(aw AS DECIMAL(28,2)) AS action_wag,
  CAST(sw - aw AS DECIMAL(38,2)) AS diff,
  CASE WHEN s.playerid IS NOT NULL AND a.playerid IS NOT NULL THEN 'both'
       WHEN s.playerid IS NOT NULL THEN 'snapshot_only' ELSE 'actions_only' END AS status
FROM s FULL OUTER JOIN a
  ON s.playerid = a.playerid AND s.customerid = a.customerid AND s.clientid = a.clientid
