-- Compare lists are upper-cased and split; summary symbols are taken as sent.
, lists AS (
  SELECT request_id, client_addr, received_at,
    regexp_replace(unnest(string_split(upper(symbols), ',')), '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') AS symbol
  FROM api_requests WHERE route = '/api/v1/ticker/compare'
),
asked AS (
  SELECT DISTINCT * FROM lists
  UNION ALL
  SELECT request_id, client_addr, received_at, ticker FROM api_requests WHERE route = '/api/v1/ticker/{ticker}/summary'
)
SELECT symbol AS requested_symbol, count(*) AS requests, count(DISTINCT client_addr) AS callers,
  max(received_at) AS last_requested_at,
  symbol IN (SELECT ticker_symbol FROM bars) AS has_bars, symbol IN (SELECT ticker FROM universe) AS configured
FROM asked WHERE symbol <> '' GROUP BY symbol
