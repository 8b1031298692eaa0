-- uses: accepted, value_dates
SELECT txn_id, account_id, txn_date, details, if(chq_no = floor(chq_no), TRY_CAST(chq_no AS BIGINT), NULL) AS chq_no,
       parsed AS value_date, withdrawal_amt, withdrawal_currency, deposit_amt, deposit_currency, balance_amt,
       year(txn_date)::INT AS year, month(txn_date)::INT AS month, day(txn_date)::INT AS day
FROM accepted LEFT JOIN value_dates ON text = value_date
