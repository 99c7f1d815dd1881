-- Distinct games and products on play rows of the last 30 days, per player and active day.
WITH active AS (SELECT DISTINCT playerid, customerid, clientid, day FROM daily_action
), play AS (
  SELECT DISTINCT playerid, customerid, clientid, day, objgameid, objprod FROM daily_action
  WHERE upper(type) IN ('WAGER', 'WINNING', 'SESSION')
)
SELECT a.playerid, a.customerid, a.clientid, a.day,
  count(DISTINCT p.objgameid) AS ngame_d30, count(DISTINCT p.objprod) AS nprod_d30
FROM active a LEFT JOIN play p ON (a.playerid, a.customerid, a.clientid) = (p.playerid, p.customerid, p.clientid)
  AND p.day BETWEEN a.day - 29 AND a.day
GROUP BY ALL
