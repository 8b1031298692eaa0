-- uses: checked, newest_changes, prices
WITH judged AS (
    SELECT r.txn_id, c.* EXCLUDE (txn_id), coalesce(c.withdrawal_amt, 0) AS taken,
           coalesce(c.deposit_amt, 0) AS paid_in,
           CASE WHEN change_id IS NULL THEN 'waiting' WHEN op = 'D' THEN 'deleted'
                WHEN c.txn_date IS NOT NULL AND (taken = 0 OR c.withdrawal_currency IS NOT NULL)
                     AND (paid_in = 0 OR c.deposit_currency IS NOT NULL) THEN 'released'
                ELSE 'still_invalid' END AS outcome
    FROM checked r LEFT JOIN newest_changes c ON c.txn_id = r.txn_id
    WHERE status = 'rejected'
)
SELECT txn_id, outcome, change_id, CASE outcome WHEN 'released' THEN txn_date END AS txn_date,
       CASE outcome WHEN 'released' THEN if(taken = 0, 0, taken * w.price) END AS withdrawal_sgd,
       CASE outcome WHEN 'released' THEN if(paid_in = 0, 0, paid_in * d.price) END AS deposit_sgd
FROM judged
LEFT JOIN prices w ON w.rate_date = txn_date AND w.currency = upper(withdrawal_currency)
LEFT JOIN prices d ON d.rate_date = txn_date AND d.currency = upper(deposit_currency)
