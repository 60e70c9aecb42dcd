, versions AS (
  SELECT DISTINCT ticker, bar_time, batch_seq, open, high, low, close, volume FROM valid
)
SELECT ticker, bar_time, count(DISTINCT batch_seq) AS versions,
  min(batch_seq) AS first_batch_seq, max(batch_seq) AS final_batch_seq,
  arg_min(close, batch_seq) AS first_close, arg_max(close, batch_seq) AS final_close,
  arg_min(volume, batch_seq) AS first_volume, arg_max(volume, batch_seq) AS final_volume
FROM versions
GROUP BY ticker, bar_time
HAVING count(DISTINCT (open, high, low, close, volume)) > 1
