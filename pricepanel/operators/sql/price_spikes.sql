SELECT ticker_symbol, asset_class, trade_date, prev_close, close_price, next_close, daily_return, typical_move
FROM (
  SELECT *, lead(close_price) OVER (PARTITION BY ticker_symbol ORDER BY trade_date) AS next_close,
    median(abs(daily_return)) OVER (PARTITION BY ticker_symbol) AS typical_move
  FROM returns
)
WHERE abs(daily_return) > 5 * typical_move
  AND (close_price - next_close) / nullif(close_price - prev_close, 0) > 0.5
