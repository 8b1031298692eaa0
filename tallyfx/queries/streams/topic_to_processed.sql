-- uses: accepted, message_prices, newest_messages
SELECT txn_id, account_id, txn_date, m.message_id,
       if(withdrawal_amt = 0, 0, withdrawal_amt * w.price) AS withdrawal_sgd,
       if(deposit_amt = 0, 0, deposit_amt * d.price) AS deposit_sgd
FROM accepted
LEFT JOIN newest_messages m ON m.rate_date = txn_date
LEFT JOIN message_prices w ON w.message_id = m.message_id AND w.currency = upper(withdrawal_currency)
LEFT JOIN message_prices d ON d.message_id = m.message_id AND d.currency = upper(deposit_currency)
