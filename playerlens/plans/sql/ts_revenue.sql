-- Gross gaming revenue to date and still to come, per player-day; all types.
WITH d AS (
  SELECT playerid, customerid, clientid, day,
    sum(CASE WHEN magnvalconv IS NOT NULL AND magnwinconv IS NOT NULL THEN magnvalconv - magnwinconv END) AS g
  FROM daily_action GROUP BY playerid, customerid, clientid, day
)
SELECT playerid, customerid, clientid, day,
  CAST(sum(g) OVER (k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS ggr_to_today,
  CAST(sum(g) OVER (k ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS DECIMAL(28,2)) AS ggr_after_today
FROM d
WINDOW k AS (PARTITION BY playerid, customerid, clientid ORDER BY day)
