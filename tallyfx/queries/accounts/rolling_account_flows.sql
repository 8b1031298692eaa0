-- uses: in_sgd
SELECT account_id, txn_date, count(*) OVER month AS txn_count_30d,
       coalesce(sum(withdrawal_sgd) OVER month, 0) AS withdrawals_30d,
       coalesce(sum(deposit_sgd) OVER month, 0) AS deposits_30d,
       coalesce(sum(withdrawal_sgd) OVER quarter, 0) AS withdrawals_90d,
       coalesce(sum(deposit_sgd) OVER quarter, 0) AS deposits_90d
FROM in_sgd WHERE account_id IS NOT NULL
WINDOW month AS (PARTITION BY account_id ORDER BY txn_date RANGE INTERVAL 29 DAYS PRECEDING),
       quarter AS (PARTITION BY account_id ORDER BY txn_date RANGE INTERVAL 89 DAYS PRECEDING)
QUALIFY row_number() OVER (PARTITION BY account_id, txn_date) = 1
