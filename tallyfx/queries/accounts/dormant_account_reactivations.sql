-- uses: checked, prices
WITH moving AS (
    SELECT account_id, txn_date, if(withdrawal_amt = 0, 0, withdrawal_amt * w.price) AS withdrawal_sgd,
           if(deposit_amt = 0, 0, deposit_amt * d.price) AS deposit_sgd
    FROM checked
    LEFT JOIN prices w ON w.rate_date = txn_date AND w.currency = upper(withdrawal_currency)
    LEFT JOIN prices d ON d.rate_date = txn_date AND d.currency = upper(deposit_currency)
    WHERE account_id IS NOT NULL AND txn_date IS NOT NULL AND (withdrawal_amt <> 0 OR deposit_amt <> 0)
), comebacks AS (
    SELECT account_id, txn_date AS reactivated_on,
           (txn_date - lag(txn_date) OVER (PARTITION BY account_id ORDER BY txn_date) - 1)::INT AS quiet_days
    FROM moving QUALIFY quiet_days >= 90
)
SELECT account_id, reactivated_on, quiet_days, count(*) AS txn_count,
       count(*) - count(withdrawal_sgd + deposit_sgd) AS unconverted_count,
       coalesce(sum(withdrawal_sgd), 0) AS withdrawals_sgd, coalesce(sum(deposit_sgd), 0) AS deposits_sgd
FROM comebacks JOIN moving USING (account_id)
WHERE txn_date - reactivated_on BETWEEN 0 AND 6
GROUP BY ALL
