-- uses: in_base
SELECT txn_id, account_id, txn_date, withdrawal_rate, deposit_rate, normalized_withdrawal,
       normalized_deposit FROM in_base
