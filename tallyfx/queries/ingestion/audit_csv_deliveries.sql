-- uses: csv_records
WITH files AS (
    SELECT file_name, count(*) AS line_count, list(line_text ORDER BY line_no) AS content,
           bool_or(line_no = 1 AND line_text = ',Account_ID,Date,Transaction_details,Chq_no,Value_date,'
                   || 'Withdrawal_amt,Withdrawal_currency,Deposit_amt,Deposit_currency,Balance_amt')
               AS header_ok
    FROM ledger_csv_lines GROUP BY file_name
), records AS (
    SELECT file_name, count(*) AS records, count(corrupt_line) AS corrupt,
           min(txn_date) AS first_date, max(txn_date) AS last_date
    FROM csv_records GROUP BY file_name
)
SELECT file_name, header_ok, line_count, coalesce(records, 0) AS record_count, coalesce(corrupt, 0) AS corrupt_count,
       first_date, last_date, nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of
FROM files LEFT JOIN records USING (file_name)
