-- uses: accepted, prices
SELECT accepted.* REPLACE (upper(withdrawal_currency) AS withdrawal_currency,
                           upper(deposit_currency) AS deposit_currency),
       if(withdrawal_amt = 0, 0, withdrawal_amt * w.price) AS withdrawal_sgd,
       if(deposit_amt = 0, 0, deposit_amt * d.price) AS deposit_sgd
FROM accepted
LEFT JOIN prices w ON w.rate_date = txn_date AND w.currency = upper(withdrawal_currency)
LEFT JOIN prices d ON d.rate_date = txn_date AND d.currency = upper(deposit_currency)
