-- uses: accepted, messages, message_prices
WITH openings AS (
    SELECT rate_date, first(message_id ORDER BY sent_at, message_id) AS message_id
    FROM messages WHERE rate_date = sent_at::DATE GROUP BY rate_date
)
SELECT txn_id, txn_date, if(o.message_id IS NULL, 'waiting', 'released') AS status, o.message_id,
       if(withdrawal_amt = 0, 0, withdrawal_amt * w.price) AS withdrawal_sgd,
       if(deposit_amt = 0, 0, deposit_amt * d.price) AS deposit_sgd
FROM accepted
LEFT JOIN openings o ON o.rate_date = txn_date
LEFT JOIN message_prices w ON w.message_id = o.message_id AND w.currency = upper(withdrawal_currency)
LEFT JOIN message_prices d ON d.message_id = o.message_id AND d.currency = upper(deposit_currency)
