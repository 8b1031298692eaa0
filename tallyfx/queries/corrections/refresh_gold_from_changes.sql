-- uses: merged, prices
SELECT account_id, date_trunc('month', txn_date)::DATE AS month_start, count(*) AS txn_count,
       coalesce(sum(withdrawal_amt * w.price), 0) AS withdrawals_sgd,
       coalesce(sum(deposit_amt * d.price), 0) AS deposits_sgd
FROM merged
LEFT JOIN prices w ON w.rate_date = txn_date AND w.currency = upper(withdrawal_currency)
LEFT JOIN prices d ON d.rate_date = txn_date AND d.currency = upper(deposit_currency)
WHERE account_id IS NOT NULL AND txn_date IS NOT NULL
  AND (coalesce(withdrawal_amt, 0) = 0 OR withdrawal_currency IS NOT NULL)
  AND (coalesce(deposit_amt, 0) = 0 OR deposit_currency IS NOT NULL)
GROUP BY ALL
