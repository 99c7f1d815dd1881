-- Tenure and share of days played, overall and in the first 7, 14, 30 days.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
)
SELECT playerid, customerid, clientid,
  CAST(max(CASE WHEN play THEN playerseniority END) AS INTEGER) AS playerseniority,
  CAST(count(DISTINCT CASE WHEN play THEN day END) AS DOUBLE)
    / CAST(max(CASE WHEN play THEN playerseniority END) + 1 AS DOUBLE) AS retRatio_hist,
  count(DISTINCT CASE WHEN play AND playerseniority <= 7 THEN day END) / 7.0::DOUBLE AS retRatio_df07,
  count(DISTINCT CASE WHEN play AND playerseniority <= 14 THEN day END) / 14.0::DOUBLE AS retRatio_df14,
  count(DISTINCT CASE WHEN play AND playerseniority <= 30 THEN day END) / 30.0::DOUBLE AS retRatio_df30
FROM a
GROUP BY playerid, customerid, clientid
