-- uses: legs, prices
SELECT txn_id, side, l.currency, rate_date, (txn_date - rate_date)::INT AS age_days, amount * price AS amount_sgd
FROM legs l LEFT JOIN prices p ON p.currency = l.currency AND rate_date BETWEEN txn_date - 3 AND txn_date
QUALIFY row_number() OVER (PARTITION BY txn_id, side ORDER BY rate_date DESC) = 1
