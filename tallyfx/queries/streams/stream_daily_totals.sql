-- uses: checked, in_sgd
SELECT c.txn_date, count(*) FILTER (status = 'accepted') AS accepted_count,
       count(*) FILTER (status = 'rejected') AS rejected_count,
       count(s.txn_id) FILTER (withdrawal_sgd + deposit_sgd IS NULL) AS unconverted_count,
       coalesce(sum(withdrawal_sgd), 0) AS withdrawals_sgd, coalesce(sum(deposit_sgd), 0) AS deposits_sgd
FROM checked c LEFT JOIN in_sgd s ON s.txn_id = c.txn_id
WHERE c.txn_date IS NOT NULL GROUP BY c.txn_date
