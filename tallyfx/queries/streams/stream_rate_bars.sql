-- uses: message_prices
SELECT rate_date, currency, first(price ORDER BY sent_at, message_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY sent_at, message_id) AS close_price, count(*) AS quote_count
FROM message_prices WHERE is_live AND currency <> 'SGD' GROUP BY ALL
