-- uses: checked
SELECT * EXCLUDE (withdrawal_flag, deposit_flag, status), date_trunc('month', txn_date)::DATE AS month_start
FROM checked WHERE status = 'accepted'
