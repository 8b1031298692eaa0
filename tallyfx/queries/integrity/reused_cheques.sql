-- uses: checked
SELECT account_id, TRY_CAST(chq_no AS BIGINT) AS chq_no,
       count(DISTINCT (txn_date, withdrawal_amt, deposit_amt)) AS presentation_count, count(*) AS row_count,
       min(txn_date) AS first_date, max(txn_date) AS last_date
FROM checked WHERE account_id IS NOT NULL AND chq_no = TRY_CAST(chq_no AS BIGINT)
GROUP BY ALL HAVING presentation_count > 1
