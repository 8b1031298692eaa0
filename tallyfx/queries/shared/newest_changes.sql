SELECT * REPLACE (
    if(isnan(withdrawal_amt), NULL, withdrawal_amt) AS withdrawal_amt,
    if(isnan(deposit_amt), NULL, deposit_amt) AS deposit_amt
)
FROM ledger_changes
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY changed_at DESC, change_id DESC) = 1
