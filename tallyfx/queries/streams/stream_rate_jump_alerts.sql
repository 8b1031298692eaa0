-- uses: message_prices
SELECT currency, message_id, sent_at, price AS sgd_price, lag(message_id) OVER quotes AS previous_message_id,
       lag(price) OVER quotes AS previous_price
FROM message_prices WHERE is_live
WINDOW quotes AS (PARTITION BY currency ORDER BY sent_at, message_id)
QUALIFY abs(price - previous_price) > 0.05 * previous_price
