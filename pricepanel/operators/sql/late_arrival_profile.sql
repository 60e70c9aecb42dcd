, joined AS (
  SELECT b.kind, date_diff('day', CAST(timezone('UTC', f.bar_time) AS DATE), CAST(timezone('UTC', b.landed_at) AS DATE)) AS lateness
  FROM feed_bars f JOIN landing_batches b USING (batch_seq)
  WHERE b.landed_at IS NOT NULL
)
SELECT kind, count(*) AS rows, count(*) FILTER (WHERE lateness > 7) AS late_rows, CAST(max(lateness) AS INTEGER) AS max_lateness_days
FROM joined GROUP BY kind
