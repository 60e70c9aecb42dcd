, daily AS (SELECT * FROM landing_batches WHERE kind = 'daily'),
days AS (
  SELECT CAST(unnest(generate_series(min(as_of_date), max(as_of_date), INTERVAL 1 DAY)) AS DATE) AS as_of_date FROM daily
)
SELECT d.as_of_date,
  (SELECT count(*) FROM daily x WHERE x.as_of_date = d.as_of_date) AS attempts,
  (SELECT x.status FROM daily x WHERE x.as_of_date = d.as_of_date ORDER BY x.requested_at DESC, x.batch_seq DESC LIMIT 1) AS last_status
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM daily x WHERE x.as_of_date = d.as_of_date AND x.status = 'landed')
