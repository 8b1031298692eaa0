-- uses: ledger, checked
WITH gaps AS (
    UNPIVOT (SELECT txn_id, COLUMNS(* EXCLUDE (txn_id, received_at)) IS NULL FROM ledger)
    ON COLUMNS(* EXCLUDE (txn_id)) INTO NAME column_name VALUE missing
), fields AS (
    SELECT unnest(['account_id', 'txn_date', 'details', 'chq_no', 'value_date', 'withdrawal_amt', 'withdrawal_currency',
                   'deposit_amt', 'deposit_currency', 'balance_amt']) AS column_name
)
SELECT column_name, count(txn_id) AS row_count, count(*) FILTER (missing) AS missing_raw,
       count(*) FILTER (missing AND column_name NOT IN ('withdrawal_amt', 'deposit_amt')) AS missing_filled,
       count(*) FILTER (status = 'accepted') AS accepted_count,
       count(*) FILTER (status = 'accepted' AND missing AND column_name NOT IN ('withdrawal_amt', 'deposit_amt'))
           AS missing_accepted
FROM fields LEFT JOIN gaps USING (column_name) LEFT JOIN checked USING (txn_id)
GROUP BY column_name
