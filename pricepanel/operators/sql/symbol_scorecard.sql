, stats AS (
  SELECT ticker_symbol, arg_min(close_price, trade_date) AS first_close, stddev_samp(daily_return) AS vol,
    avg(daily_return) AS mean_ret
  FROM returns GROUP BY ticker_symbol
),
dd AS (SELECT ticker_symbol, min(drawdown_pct) AS max_drawdown FROM drawdown GROUP BY ticker_symbol),
last_vol AS (SELECT ticker_symbol, volatility_30d FROM features QUALIFY row_number() OVER (PARTITION BY ticker_symbol ORDER BY trade_date DESC) = 1)
SELECT s.ticker_symbol, s.asset_class, s.days_tracked, s.last_date, s.last_close,
  (s.last_close - st.first_close) / nullif(st.first_close, 0) AS cumulative_return,
  st.vol AS return_volatility, dd.max_drawdown, st.mean_ret / nullif(st.vol, 0) AS return_to_risk_ratio,
  lv.volatility_30d
FROM summary s JOIN stats st USING (ticker_symbol) JOIN dd USING (ticker_symbol) JOIN last_vol lv USING (ticker_symbol)
