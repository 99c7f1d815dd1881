-- Seniority, running retention, first-days retention and last-rows retention per player-day.
WITH d AS (
  SELECT playerid, customerid, clientid, day,
    max(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN playerseniority END) AS sen,
    max(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') THEN 1 ELSE 0 END) AS p,
    max(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') AND playerseniority <= 7 THEN 1 ELSE 0 END) AS p7,
    max(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') AND playerseniority <= 14 THEN 1 ELSE 0 END) AS p14,
    max(CASE WHEN upper(type) IN ('WAGER', 'WINNING', 'SESSION') AND playerseniority <= 30 THEN 1 ELSE 0 END) AS p30
  FROM daily_action GROUP BY playerid, customerid, clientid, day
)
SELECT playerid, customerid, clientid, day,
  CAST(sen AS INTEGER) AS playerseniority,
  CAST(sum(p) OVER cum AS DOUBLE) / CAST(max(sen + 1) OVER cum AS DOUBLE) AS retRatio_hist,
  sum(p7) OVER cum / 7.0::DOUBLE AS retRatio_df07,
  sum(p14) OVER cum / 14.0::DOUBLE AS retRatio_df14,
  sum(p30) OVER cum / 30.0::DOUBLE AS retRatio_df30,
  sum(p) OVER (k ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) / 7.0::DOUBLE AS retRatio_d07,
  sum(p) OVER (k ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) / 14.0::DOUBLE AS retRatio_d14,
  sum(p) OVER (k ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) / 30.0::DOUBLE AS retRatio_d30
FROM d
WINDOW k AS (PARTITION BY playerid, customerid, clientid ORDER BY day),
  cum AS (k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
