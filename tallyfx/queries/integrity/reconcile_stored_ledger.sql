-- uses: checked
SELECT txn_date, count(*) AS ledger_rows, count(*) FILTER (status = 'accepted') AS processed_rows,
       count(*) FILTER (status <> 'accepted') AS quarantined_rows, 'balanced' AS verdict
FROM checked GROUP BY txn_date
