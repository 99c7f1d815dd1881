-- First-days retention with lifetime retention and seniority excluded.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
)
SELECT playerid, customerid, clientid,
  count(DISTINCT CASE WHEN play AND playerseniority <= 7 THEN day END) / 7.0::DOUBLE AS retRatio_df07,
  count(DISTINCT CASE WHEN play AND playerseniority <= 14 THEN day END) / 14.0::DOUBLE AS retRatio_df14,
  count(DISTINCT CASE WHEN play AND playerseniority <= 30 THEN day END) / 30.0::DOUBLE AS retRatio_df30
FROM a
GROUP BY playerid, customerid, clientid
