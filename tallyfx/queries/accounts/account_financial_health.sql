-- uses: in_sgd
WITH months AS (
    SELECT account_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM in_sgd WHERE account_id IS NOT NULL GROUP BY account_id
), totals AS (
    SELECT account_id, month_start, coalesce(sum(deposit_sgd), 0) AS deposits,
           coalesce(sum(withdrawal_sgd), 0) AS withdrawals,
           min(balance_amt) AS lowest, max(txn_date) AS last_date
    FROM months LEFT JOIN in_sgd USING (account_id, month_start) GROUP BY ALL
)
SELECT account_id, count(*)::INT AS month_count, avg(deposits) AS avg_deposits_sgd,
       avg(withdrawals) AS avg_withdrawals_sgd,
       CASE WHEN avg(deposits) > 0.005 THEN avg(withdrawals) / avg(deposits) END AS spend_ratio,
       CASE WHEN avg(deposits) > 0.005 THEN round(stddev_pop(deposits) / avg(deposits), 4) END AS deposit_variation,
       count(*) FILTER (withdrawals - deposits > 0.005)::INT AS deficit_months, min(lowest) AS lowest_balance,
       (max(max(last_date)) OVER () - max(last_date))::INT AS idle_days
FROM totals GROUP BY account_id
