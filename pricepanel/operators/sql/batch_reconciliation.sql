, landed AS (
  SELECT batch_seq, count(*) AS rows_landed,
    count(*) FILTER (WHERE NOT (open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND volume IS NOT NULL AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close))) AS invalid_rows
  FROM feed_bars GROUP BY batch_seq
),
winners AS (SELECT batch_seq, count(*) AS winning_keys FROM raw GROUP BY batch_seq)
SELECT b.batch_seq, b.kind, b.status, coalesce(l.rows_landed, 0) AS rows_landed,
  coalesce(l.invalid_rows, 0) AS invalid_rows, coalesce(w.winning_keys, 0) AS winning_keys
FROM landing_batches b LEFT JOIN landed l USING (batch_seq) LEFT JOIN winners w USING (batch_seq)
