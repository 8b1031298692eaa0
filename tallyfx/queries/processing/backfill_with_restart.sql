-- uses: checked, in_base, rates
WITH calendar AS (
    SELECT unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS run_date FROM checked
)
SELECT run_date, count(c.txn_id) AS rows_read, count(*) FILTER (status = 'rejected') AS rows_rejected,
       count(*) FILTER (withdrawal_flag) AS withdrawal_faults, count(*) FILTER (deposit_flag) AS deposit_faults,
       count(b.txn_id) AS rows_stored,
       count(b.txn_id) FILTER (normalized_withdrawal + normalized_deposit IS NULL) AS rows_unconverted,
       run_date IN (SELECT rate_date FROM rates) AS has_rates
FROM calendar LEFT JOIN checked c ON c.txn_date = run_date LEFT JOIN in_base b ON b.txn_id = c.txn_id
GROUP BY run_date
