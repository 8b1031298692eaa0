-- uses: message_rates
SELECT message_id, own.sent_at, own.rate_date, own.currency, sgd.rate / own.rate AS price,
       own.rate_date = own.sent_at::DATE AS is_live
FROM message_rates own JOIN message_rates sgd USING (message_id)
WHERE sgd.currency = 'SGD'
