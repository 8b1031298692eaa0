-- uses: in_sgd
SELECT txn_id, account_id, txn_date, withdrawal_sgd, count(*) OVER history::INT AS history_count,
       avg(withdrawal_sgd) OVER history AS history_mean,
       history_mean + 4 * stddev_samp(withdrawal_sgd) OVER history + 1 AS limit_sgd
FROM in_sgd WHERE account_id IS NOT NULL AND withdrawal_sgd > 0
WINDOW history AS (PARTITION BY account_id ORDER BY txn_date, txn_id ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 10 AND withdrawal_sgd > limit_sgd
