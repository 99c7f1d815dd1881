-- Per day data-quality counts of the action facts.
WITH d AS (
  SELECT day, count(*) AS n FROM (SELECT DISTINCT * FROM daily_action) GROUP BY day
)
SELECT a.day,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - any_value(d.n) AS BIGINT) AS repeated_rows,
  CAST(count(*) FILTER (WHERE magnvalconv IS NULL) AS BIGINT) AS null_wager,
  CAST(count(*) FILTER (WHERE magnwinconv IS NULL) AS BIGINT) AS null_win,
  CAST(count(*) FILTER (WHERE upper(trim(type)) IS NULL
    OR upper(trim(type)) NOT IN ('WAGER', 'WINNING', 'SESSION', 'DEPOSIT', 'WITHDRAWAL', 'BONUS', 'ADJUSTMENT')) AS BIGINT) AS unknown_type,
  CAST(count(*) FILTER (WHERE wherechannel IS NULL OR wherechannel NOT IN ('Mobile', 'Internet', 'Retail')) AS BIGINT) AS odd_channel,
  CAST(count(*) FILTER (WHERE objgameid IS NOT NULL AND objgameid NOT IN (SELECT gameid FROM game_catalog)) AS BIGINT) AS orphan_game
FROM daily_action a JOIN d ON a.day = d.day
GROUP BY a.day
