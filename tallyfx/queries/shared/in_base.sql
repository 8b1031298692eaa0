-- uses: accepted, rates
SELECT txn_id, account_id, txn_date, details, withdrawal_amt, withdrawal_currency, deposit_amt, deposit_currency,
       balance_amt, b.base, w.rate AS withdrawal_rate, d.rate AS deposit_rate,
       if(withdrawal_amt = 0, 0, withdrawal_amt / w.rate) AS normalized_withdrawal,
       if(deposit_amt = 0, 0, deposit_amt / d.rate) AS normalized_deposit
FROM accepted
LEFT JOIN (SELECT DISTINCT rate_date, base FROM rates) b ON b.rate_date = txn_date
LEFT JOIN rates w ON w.rate_date = txn_date AND w.currency = withdrawal_currency
LEFT JOIN rates d ON d.rate_date = txn_date AND d.currency = deposit_currency
