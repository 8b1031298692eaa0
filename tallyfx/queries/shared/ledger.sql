-- The raw ledger with NaN read as null.
SELECT * REPLACE (
    if(isnan(chq_no), NULL, chq_no) AS chq_no,
    if(isnan(withdrawal_amt), NULL, withdrawal_amt) AS withdrawal_amt,
    if(isnan(deposit_amt), NULL, deposit_amt) AS deposit_amt,
    if(isnan(balance_amt), NULL, balance_amt) AS balance_amt
)
FROM ledger_entries
