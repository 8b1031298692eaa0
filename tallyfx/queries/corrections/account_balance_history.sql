-- uses: closings
SELECT account_id, txn_date AS valid_from, lead(txn_date) OVER (PARTITION BY account_id ORDER BY txn_date) AS valid_to,
       balance_amt, valid_to IS NULL AS is_current
FROM (
    FROM closings QUALIFY balance_amt IS DISTINCT FROM lag(balance_amt) OVER (PARTITION BY account_id ORDER BY txn_date)
)
