-- uses: ledger
SELECT * REPLACE (coalesce(withdrawal_amt, 0) AS withdrawal_amt, coalesce(deposit_amt, 0) AS deposit_amt),
       coalesce(withdrawal_amt, 0) <> 0 AND withdrawal_currency IS NULL AS withdrawal_flag,
       coalesce(deposit_amt, 0) <> 0 AND deposit_currency IS NULL AS deposit_flag,
       CASE WHEN txn_date IS NULL THEN 'undated' WHEN withdrawal_flag OR deposit_flag THEN 'rejected'
            ELSE 'accepted' END AS status
FROM ledger
