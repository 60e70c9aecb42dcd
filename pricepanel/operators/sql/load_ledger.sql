, versions AS (SELECT DISTINCT ticker, bar_time, batch_seq, row(open, high, low, close, volume) AS bar FROM valid),
steps AS (
  SELECT batch_seq, bar, lag(bar) OVER (PARTITION BY ticker, bar_time ORDER BY batch_seq) AS before,
    row_number() OVER (PARTITION BY ticker, bar_time ORDER BY batch_seq) = 1 AS is_new
  FROM versions
),
counts AS (
  SELECT batch_seq, count(*) FILTER (WHERE is_new) AS inserted_keys,
    count(*) FILTER (WHERE NOT is_new AND bar IS DISTINCT FROM before) AS changed_keys,
    count(*) FILTER (WHERE NOT is_new AND bar IS NOT DISTINCT FROM before) AS unchanged_keys
  FROM steps GROUP BY batch_seq
)
SELECT b.batch_seq, coalesce(inserted_keys, 0) AS inserted_keys, coalesce(changed_keys, 0) AS changed_keys,
  coalesce(unchanged_keys, 0) AS unchanged_keys,
  CAST(sum(coalesce(inserted_keys, 0)) OVER (ORDER BY b.batch_seq) AS BIGINT) AS table_rows
FROM (SELECT DISTINCT batch_seq FROM feed_bars) b LEFT JOIN counts USING (batch_seq)
