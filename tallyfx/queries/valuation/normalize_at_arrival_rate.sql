-- uses: legs, message_prices
WITH quotes AS (
    FROM message_prices WHERE is_live
    QUALIFY row_number() OVER (PARTITION BY currency, sent_at ORDER BY message_id DESC) = 1
)
SELECT txn_id, side, l.currency, message_id, sent_at, amount * price AS amount_sgd
FROM legs l ASOF LEFT JOIN quotes q ON q.currency = l.currency AND received_at >= sent_at
