-- uses: ledger, in_sgd
WITH previous AS (
    SELECT txn_id, lag(txn_id) OVER account AS previous_txn_id, lag(balance_amt) OVER account AS previous_balance
    FROM ledger WHERE account_id IS NOT NULL AND txn_date IS NOT NULL
    WINDOW account AS (PARTITION BY account_id ORDER BY txn_date, txn_id)
)
SELECT txn_id, account_id, txn_date, previous_txn_id, balance_amt,
       previous_balance + deposit_sgd - withdrawal_sgd AS expected_balance
FROM in_sgd JOIN previous USING (txn_id)
WHERE abs(balance_amt - expected_balance) > 1 + 0.02 * (abs(deposit_sgd) + abs(withdrawal_sgd))
