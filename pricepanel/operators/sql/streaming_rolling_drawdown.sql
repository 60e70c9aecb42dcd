SELECT trade_date, ticker_symbol, close_price, rolling_max_365d, drawdown_pct FROM rolling_dd
