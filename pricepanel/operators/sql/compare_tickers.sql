SELECT trade_date, ticker_symbol, close_price, rolling_max_365d, drawdown_pct FROM rolling_dd
WHERE ticker_symbol IN ('GC=F', 'SI=F', 'HG=F', '')
ORDER BY trade_date DESC, ticker_symbol LIMIT 5
