-- The newest bar of each configured symbol before the end of each day without a landed daily run.
, daily AS (SELECT * FROM landing_batches WHERE kind = 'daily'),
gaps AS (
  SELECT CAST(d AS DATE) AS as_of_date
  FROM (SELECT unnest(generate_series(min(as_of_date), max(as_of_date), INTERVAL 1 DAY)) AS d FROM daily)
  WHERE CAST(d AS DATE) NOT IN (SELECT as_of_date FROM daily WHERE status = 'landed')
)
SELECT g.as_of_date, r.ticker, r.asset_class, r.bar_time, r.open, r.high, r.low, r.close, r.volume, r.batch_seq
FROM gaps g JOIN raw r ON r.bar_time < CAST(g.as_of_date + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
WHERE r.ticker IN (SELECT ticker FROM universe)
QUALIFY row_number() OVER (PARTITION BY g.as_of_date, r.ticker ORDER BY r.bar_time DESC) = 1
