SELECT trade_date, ticker_symbol, close_price, rolling_max_365d, drawdown_pct FROM rolling_dd, max_date
WHERE ticker_symbol = 'GC=F' AND trade_date >= max_date.d - INTERVAL 90 DAY
