-- Running mean of daily mean days between plays; no type test.
WITH d AS (
  SELECT playerid, customerid, clientid, day,
    avg(CASE WHEN playerseniority < 7 THEN playerd2play END) AS a7,
    avg(CASE WHEN playerseniority < 7 THEN playerd2playgame END) AS b7,
    avg(CASE WHEN playerseniority < 7 THEN playerd2playgametype END) AS c7,
    avg(CASE WHEN playerseniority < 14 THEN playerd2play END) AS a14,
    avg(CASE WHEN playerseniority < 14 THEN playerd2playgame END) AS b14,
    avg(CASE WHEN playerseniority < 14 THEN playerd2playgametype END) AS c14,
    avg(playerd2play) AS ah, avg(playerd2playgame) AS bh, avg(playerd2playgametype) AS ch
  FROM daily_action GROUP BY playerid, customerid, clientid, day
)
SELECT playerid, customerid, clientid, day,
  avg(a7) OVER cum AS d2Play_df07, avg(b7) OVER cum AS d2PlayGame_df07, avg(c7) OVER cum AS d2PlayGameType_df07,
  avg(a14) OVER cum AS d2Play_df14, avg(b14) OVER cum AS d2PlayGame_df14, avg(c14) OVER cum AS d2PlayGameType_df14,
  avg(ah) OVER cum AS d2Play_hist, avg(bh) OVER cum AS d2PlayGame_hist, avg(ch) OVER cum AS d2PlayGameType_hist
FROM d
WINDOW cum AS (PARTITION BY playerid, customerid, clientid ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
