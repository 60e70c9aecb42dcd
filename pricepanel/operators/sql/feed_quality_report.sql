, flagged AS (
  SELECT *, (open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)) AS ok
  FROM feed_bars
),
restated AS (
  SELECT ticker, count(*) AS n FROM (
    SELECT ticker, bar_time FROM (SELECT DISTINCT ticker, bar_time, open, high, low, close, volume FROM valid)
    GROUP BY ticker, bar_time HAVING count(*) > 1
  ) GROUP BY ticker
)
SELECT f.ticker, count(*) AS rows_landed,
  count(*) - count(DISTINCT (f.bar_time, f.batch_seq)) AS repeated_rows,
  count(*) FILTER (WHERE NOT ok) AS invalid_rows,
  count(*) FILTER (WHERE ok AND high < low) AS high_below_low_rows,
  count(*) FILTER (WHERE ok AND (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0)) AS non_positive_price_rows,
  count(*) FILTER (WHERE ok AND volume = 0) AS zero_volume_rows,
  coalesce(any_value(r.n), 0) AS restated_keys
FROM flagged f LEFT JOIN restated r USING (ticker)
GROUP BY f.ticker
