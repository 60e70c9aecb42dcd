SELECT u.ticker, count(r.ticker) AS bar_count, count(r.ticker) > 0 AS has_data
FROM universe u LEFT JOIN raw r ON r.ticker = u.ticker
GROUP BY u.ticker
