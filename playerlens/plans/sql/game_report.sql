-- Per game on play rows: players, rows, amount wagered and catalog attributes.
WITH g AS (
  SELECT objgameid,
    count(DISTINCT (playerid, customerid, clientid)) AS players,
    count(*) AS play_rows,
    sum(coalesce(magnvalconv, 0)) AS wagered
  FROM daily_action
  WHERE upper(type) IN ('WAGER', 'WINNING', 'SESSION') AND objgameid IS NOT NULL
  GROUP BY objgameid
)
SELECT g.objgameid, c.game_name, c.gametype, c.prod,
  CAST(players AS BIGINT) AS players, CAST(play_rows AS BIGINT) AS play_rows, CAST(wagered AS DECIMAL(28,2)) AS wagered
FROM g LEFT JOIN game_catalog c ON c.gameid = g.objgameid
