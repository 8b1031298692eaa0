-- uses: csv_records, prices
WITH postings AS (
    SELECT txn_date, coalesce(withdrawal_amt, 0) AS taken, coalesce(deposit_amt, 0) AS paid_in,
           (taken = 0 OR withdrawal_currency IS NOT NULL) AND (paid_in = 0 OR deposit_currency IS NOT NULL) AS ok,
           if(taken = 0, 0, taken * w.price) AS withdrawal_sgd, if(paid_in = 0, 0, paid_in * d.price) AS deposit_sgd
    FROM (SELECT DISTINCT * EXCLUDE (file_name) FROM csv_records WHERE txn_date IS NOT NULL)
    LEFT JOIN prices w ON w.rate_date = txn_date AND w.currency = upper(withdrawal_currency)
    LEFT JOIN prices d ON d.rate_date = txn_date AND d.currency = upper(deposit_currency)
)
SELECT date_trunc('month', txn_date)::DATE AS month_start,
       count(*) FILTER (ok) AS accepted_count, count(*) FILTER (NOT ok) AS rejected_count,
       count(*) FILTER (ok AND withdrawal_sgd + deposit_sgd IS NULL) AS unconverted_count,
       coalesce(sum(withdrawal_sgd) FILTER (ok), 0) AS withdrawals_sgd,
       coalesce(sum(deposit_sgd) FILTER (ok), 0) AS deposits_sgd
FROM postings GROUP BY 1
