, seen AS (
  SELECT DISTINCT v.ticker, v.bar_time, v.batch_seq, v.close, v.volume, l.requested_at
  FROM valid v JOIN landing_batches l ON l.batch_seq = v.batch_seq AND l.kind = 'manual'
),
traded AS (
  SELECT *, volume - lag(volume, 1, 0) OVER (PARTITION BY ticker, bar_time ORDER BY requested_at, batch_seq) AS added,
    row_number() OVER (PARTITION BY ticker ORDER BY requested_at, batch_seq, bar_time) AS n
  FROM seen
)
SELECT ticker, to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, count(*) AS snapshots,
  arg_min(close, n) AS open_price, max(close) AS high_price, min(close) AS low_price, arg_max(close, n) AS close_price,
  CAST(sum(added) AS BIGINT) AS trade_volume
FROM traded GROUP BY ALL
