-- Lowest twentieth and hundredth of each series of returns, counts rounded up.
, known AS (SELECT * FROM returns WHERE daily_return IS NOT NULL),
series AS (
  SELECT 'symbol' AS level, ticker_symbol AS name, daily_return AS v FROM known
  UNION ALL
  SELECT 'asset_class', asset_class, avg(daily_return) FROM known GROUP BY asset_class, trade_date
),
lists AS (SELECT level, name, count(*) AS n, list(v ORDER BY v) AS vs FROM series GROUP BY level, name)
SELECT level, name, n AS observations,
  vs[(n + 19) // 20] AS var_95, list_avg(vs[1:(n + 19) // 20]) AS shortfall_95,
  vs[(n + 99) // 100] AS var_99, list_avg(vs[1:(n + 99) // 100]) AS shortfall_99
FROM lists
