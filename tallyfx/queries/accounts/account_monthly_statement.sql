-- uses: in_sgd
WITH months AS (
    SELECT account_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM in_sgd WHERE account_id IS NOT NULL GROUP BY account_id
), totals AS (
    SELECT account_id, month_start, count(txn_id) AS txn_count,
           count(txn_id) FILTER (withdrawal_sgd + deposit_sgd IS NULL) AS unconverted_count,
           coalesce(sum(deposit_sgd), 0) AS deposits_sgd, coalesce(sum(withdrawal_sgd), 0) AS withdrawals_sgd,
           last(balance_amt ORDER BY txn_date, txn_id) FILTER (balance_amt IS NOT NULL) AS stated
    FROM months LEFT JOIN in_sgd USING (account_id, month_start) GROUP BY ALL
), closed AS (
    SELECT * EXCLUDE (stated),
           last_value(stated IGNORE NULLS) OVER (PARTITION BY account_id ORDER BY month_start) AS closing_balance
    FROM totals
)
SELECT * EXCLUDE (closing_balance),
       lag(closing_balance) OVER (PARTITION BY account_id ORDER BY month_start) AS opening_balance, closing_balance
FROM closed
