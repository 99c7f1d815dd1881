-- Days between plays per player, game and game type, recomputed from play days.
WITH p AS (
  SELECT DISTINCT playerid, customerid, clientid, day, objgameid, gametype
  FROM daily_action WHERE upper(type) IN ('WAGER', 'WINNING', 'SESSION')
)
SELECT t.playerid, t.customerid, t.clientid, t.day, t.objgameid, t.gametype,
  CAST(date_diff('day', (SELECT max(x.day) FROM p x WHERE x.playerid = t.playerid AND x.customerid = t.customerid
      AND x.clientid = t.clientid AND x.day < t.day), t.day) AS INTEGER) AS playerd2play,
  CAST(date_diff('day', (SELECT max(x.day) FROM p x WHERE x.playerid = t.playerid AND x.customerid = t.customerid
      AND x.clientid = t.clientid AND x.day < t.day AND x.objgameid = t.objgameid), t.day) AS INTEGER) AS playerd2playgame,
  CAST(date_diff('day', (SELECT max(x.day) FROM p x WHERE x.playerid = t.playerid AND x.customerid = t.customerid
      AND x.clientid = t.clientid AND x.day < t.day AND x.gametype = t.gametype), t.day) AS INTEGER) AS playerd2playgametype
FROM p t
