-- uses: closings
SELECT account_id, txn_date + unnest(range(days))::INT AS day, balance_amt
FROM (
    SELECT *, coalesce(lead(txn_date) OVER (PARTITION BY account_id ORDER BY txn_date), max(txn_date) OVER () + 1)
              - txn_date AS days
    FROM closings
)
