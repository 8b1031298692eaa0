-- uses: prices, message_prices, newest_messages
SELECT rate_date, currency, f.price AS file_price, t.price AS topic_price,
       CASE WHEN t.price IS NULL THEN 'file_only' WHEN f.price IS NULL THEN 'topic_only'
            WHEN abs(f.price - t.price) > 0.005 * f.price THEN 'differs' ELSE 'agrees' END AS verdict
FROM prices f FULL JOIN (FROM message_prices SEMI JOIN newest_messages USING (message_id)) t USING (rate_date, currency)
WHERE currency <> 'SGD'
