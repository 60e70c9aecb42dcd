-- A cross trades if the symbol's cross before it was of the other kind; a first death cross doesn't.
, means AS (
  SELECT *, lag(avg_close_7d) OVER w AS p7, lag(avg_close_30d) OVER w AS p30
  FROM features WINDOW w AS (PARTITION BY ticker_symbol ORDER BY trade_date)
),
crosses AS (
  SELECT ticker_symbol, trade_date, close_price, avg_close_7d > avg_close_30d AS golden FROM means
  WHERE (p7 <= p30 AND avg_close_7d > avg_close_30d) OR (p7 >= p30 AND avg_close_7d < avg_close_30d)
),
traded AS (
  SELECT * FROM crosses
  QUALIFY golden <> coalesce(lag(golden) OVER (PARTITION BY ticker_symbol ORDER BY trade_date), false)
),
ends AS (
  SELECT ticker_symbol, asset_class, arg_min(close_price, trade_date) AS first_close, arg_max(close_price, trade_date) AS last_close
  FROM bars GROUP BY ticker_symbol, asset_class
),
trades AS (
  SELECT t.ticker_symbol, t.golden,
    (coalesce(lead(t.close_price) OVER (PARTITION BY t.ticker_symbol ORDER BY t.trade_date), e.last_close) - t.close_price)
      / nullif(t.close_price, 0) AS earned
  FROM traded t JOIN ends e USING (ticker_symbol)
)
SELECT e.ticker_symbol, e.asset_class, count(t.golden) AS trades, count(*) FILTER (WHERE t.earned > 0) AS winning_trades,
  CASE WHEN count(t.golden) = 0 THEN 0.0 WHEN count(t.golden) = count(t.earned) THEN product(1 + t.earned) - 1 END AS strategy_return,
  (e.last_close - e.first_close) / nullif(e.first_close, 0) AS buy_and_hold_return
FROM ends e LEFT JOIN (SELECT * FROM trades WHERE golden) t USING (ticker_symbol)
GROUP BY e.ticker_symbol, e.asset_class, e.first_close, e.last_close
