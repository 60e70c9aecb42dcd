SELECT * FROM (
  SELECT *,
    CASE WHEN open IS NULL THEN 'open is null' WHEN isnan(open) THEN 'open is NaN'
         WHEN high IS NULL THEN 'high is null' WHEN isnan(high) THEN 'high is NaN'
         WHEN low IS NULL THEN 'low is null' WHEN isnan(low) THEN 'low is NaN'
         WHEN close IS NULL THEN 'close is null' WHEN isnan(close) THEN 'close is NaN'
         WHEN volume IS NULL THEN 'volume is null' END AS reject_reason
  FROM feed_bars
) WHERE reject_reason IS NOT NULL
