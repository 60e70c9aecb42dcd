-- Compare lists are upper-cased and split; summary symbols are taken as sent.
, asked AS (
  SELECT DISTINCT request_id, received_at,
    regexp_replace(unnest(string_split(upper(symbols), ',')), '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') AS symbol
  FROM api_requests WHERE route = '/api/v1/ticker/compare'
  UNION ALL
  SELECT request_id, received_at, ticker FROM api_requests WHERE route = '/api/v1/ticker/{ticker}/summary'
),
landed AS (
  SELECT v.ticker, v.bar_time, v.batch_seq, v.close, l.landed_at, s.trade_date
  FROM valid v JOIN landing_batches l ON l.batch_seq = v.batch_seq
  JOIN (SELECT DISTINCT ticker_symbol, bar_time, trade_date FROM staged_all) s ON s.ticker_symbol = v.ticker AND s.bar_time = v.bar_time
),
held AS (
  SELECT request_id, symbol, received_at, max(trade_date) AS trade_date,
    arg_max(close, (trade_date, l.bar_time, l.batch_seq)) AS close_price
  FROM asked LEFT JOIN landed l ON l.ticker = symbol AND l.landed_at <= received_at
  WHERE symbol IN (SELECT ticker_symbol FROM bars)
  GROUP BY ALL
)
SELECT request_id, symbol AS requested_symbol, received_at, h.trade_date, h.close_price,
  CAST(CAST(timezone('UTC', received_at) AS DATE) - h.trade_date AS INTEGER) AS age_days,
  b.close_price AS final_close, b.close_price <> h.close_price AS corrected
FROM held h LEFT JOIN bars b ON b.ticker_symbol = symbol AND b.trade_date = h.trade_date
