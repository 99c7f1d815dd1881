-- Share of the last 7, 14 and 30 calendar days up to 2025-06-30 with play.
WITH a AS (
  SELECT *, coalesce(upper(type) IN ('WAGER', 'WINNING', 'SESSION'), false) AS play FROM daily_action
)
SELECT playerid, customerid, clientid,
  count(DISTINCT CASE WHEN play AND day > DATE '2025-06-30' - 7 AND day <= DATE '2025-06-30' THEN day END) / 7.0::DOUBLE AS retRatio_d07,
  count(DISTINCT CASE WHEN play AND day > DATE '2025-06-30' - 14 AND day <= DATE '2025-06-30' THEN day END) / 14.0::DOUBLE AS retRatio_d14,
  count(DISTINCT CASE WHEN play AND day > DATE '2025-06-30' - 30 AND day <= DATE '2025-06-30' THEN day END) / 30.0::DOUBLE AS retRatio_d30
FROM a
GROUP BY playerid, customerid, clientid
