-- Distinct action rows with their number of copies.
SELECT playerid, customerid, clientid, day, type, wherechannel, objgameid, objprod, gametype,
  magnvalconv, magnwinconv, playerseniority, playerd2play, playerd2playgame, playerd2playgametype,
  CAST(count(*) AS BIGINT) AS copies
FROM daily_action
GROUP BY ALL
