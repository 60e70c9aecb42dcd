SELECT request_id, client_addr, received_at, minute_start, position FROM (
  SELECT *, date_trunc('minute', received_at) AS minute_start,
    row_number() OVER (PARTITION BY client_addr, date_trunc('minute', received_at) ORDER BY received_at, request_id) AS position
  FROM api_requests WHERE route = '/api/v1/ticker/{ticker}/summary')
WHERE position > 30
