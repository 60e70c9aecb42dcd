-- A version ends where the next batch with other values begins.
, numbered AS (
  SELECT *, lag((open, high, low, close, volume)) OVER (PARTITION BY ticker, bar_time ORDER BY batch_seq) AS before
  FROM (SELECT DISTINCT ticker, bar_time, batch_seq, open, high, low, close, volume FROM valid)
),
begun AS (SELECT * FROM numbered WHERE before IS NULL OR before <> (open, high, low, close, volume)),
spans AS (
  SELECT *, row_number() OVER w AS version, lead(batch_seq) OVER w AS next_batch_seq
  FROM begun WINDOW w AS (PARTITION BY ticker, bar_time ORDER BY batch_seq)
)
SELECT s.ticker, s.bar_time, s.version, s.open, s.high, s.low, s.close, s.volume,
  s.batch_seq AS first_batch_seq, s.next_batch_seq, a.landed_at AS known_from, b.landed_at AS known_until
FROM spans s
LEFT JOIN landing_batches a ON a.batch_seq = s.batch_seq
LEFT JOIN landing_batches b ON b.batch_seq = s.next_batch_seq
