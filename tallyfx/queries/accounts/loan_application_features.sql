-- uses: in_sgd
SELECT application_id, a.account_id, applied_on, count(txn_id) AS txn_count,
       coalesce(sum(deposit_sgd), 0) AS deposits_sgd, coalesce(sum(withdrawal_sgd), 0) AS withdrawals_sgd,
       count(*) FILTER (withdrawal_amt <> 0 AND withdrawal_currency <> 'SGD'
                        OR deposit_amt <> 0 AND deposit_currency <> 'SGD')
           AS foreign_count,
       count(*) FILTER (balance_amt < 0) AS overdrawn_count,
       last(balance_amt ORDER BY txn_date, txn_id) FILTER (balance_amt IS NOT NULL) AS last_balance
FROM loan_applications a
LEFT JOIN in_sgd p ON p.account_id = a.account_id AND applied_on - txn_date BETWEEN 1 AND 180
                  AND received_at < applied_on
GROUP BY ALL
