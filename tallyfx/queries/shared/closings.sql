-- uses: ledger
SELECT account_id, txn_date, arg_max(balance_amt, txn_id) AS balance_amt
FROM ledger
WHERE account_id IS NOT NULL AND txn_date IS NOT NULL AND balance_amt IS NOT NULL
GROUP BY ALL
