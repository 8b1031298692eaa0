-- uses: in_sgd, landings, landing_rates
WITH first_prices AS (
    SELECT rate_date, own.currency, sgd.rate / own.rate AS price
    FROM landing_rates own JOIN landing_rates sgd USING (rate_date, landing_no)
    WHERE sgd.currency = 'SGD' AND landing_no = 1
)
SELECT txn_id, txn_date, if(withdrawal_amt = 0, 0, withdrawal_amt * w.price) AS old_withdrawal_sgd,
       if(deposit_amt = 0, 0, deposit_amt * d.price) AS old_deposit_sgd,
       withdrawal_sgd AS new_withdrawal_sgd, deposit_sgd AS new_deposit_sgd
FROM in_sgd
LEFT JOIN first_prices w ON w.rate_date = txn_date AND w.currency = withdrawal_currency
LEFT JOIN first_prices d ON d.rate_date = txn_date AND d.currency = deposit_currency
WHERE txn_date IN (SELECT rate_date FROM landings WHERE landing_no > 1)
