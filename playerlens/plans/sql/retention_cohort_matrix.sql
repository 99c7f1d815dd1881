-- Share of each first-action-week cohort with play in each later week (Monday weeks).
WITH s AS (
  SELECT playerid, customerid, clientid, date_trunc('week', min(day))::DATE AS cohort_week
  FROM daily_action GROUP BY playerid, customerid, clientid
), z AS (
  SELECT cohort_week, count(*) AS cohort_size FROM s GROUP BY cohort_week
), w AS (
  SELECT DISTINCT a.playerid, a.customerid, a.clientid, s.cohort_week,
    CAST(date_diff('day', s.cohort_week, date_trunc('week', a.day)::DATE) / 7 AS INTEGER) AS week_offset
  FROM daily_action a JOIN s USING (playerid, customerid, clientid)
  WHERE upper(a.type) IN ('WAGER', 'WINNING', 'SESSION')
)
SELECT w.cohort_week, w.week_offset, CAST(any_value(z.cohort_size) AS BIGINT) AS cohort_size,
  CAST(count(*) AS BIGINT) AS active, count(*)::DOUBLE / any_value(z.cohort_size)::DOUBLE AS share
FROM w JOIN z USING (cohort_week)
WHERE w.week_offset >= 0
GROUP BY w.cohort_week, w.week_offset
