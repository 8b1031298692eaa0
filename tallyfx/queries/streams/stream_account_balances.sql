-- uses: in_sgd
SELECT account_id, count(*) AS txn_count, coalesce(sum(withdrawal_sgd), 0) AS withdrawals_sgd,
       coalesce(sum(deposit_sgd), 0) AS deposits_sgd,
       last(s.balance_amt ORDER BY txn_date, txn_id) FILTER (s.balance_amt IS NOT NULL) AS balance_amt,
       max(txn_date) FILTER (s.balance_amt IS NOT NULL) AS balance_date,
       last(txn_id ORDER BY txn_date, txn_id) FILTER (s.balance_amt IS NOT NULL) AS balance_txn_id
FROM in_sgd s WHERE account_id IS NOT NULL GROUP BY account_id
