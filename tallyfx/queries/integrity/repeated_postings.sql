-- uses: ledger
SELECT txn_id, account_id, received_at, first_value(txn_id) OVER copies AS original_txn_id,
       (row_number() OVER copies - 1)::INT AS copy_no
FROM ledger
WINDOW copies AS (
    PARTITION BY account_id, txn_date, details, chq_no, value_date, withdrawal_amt, withdrawal_currency, deposit_amt,
                 deposit_currency, balance_amt
    ORDER BY received_at, txn_id
)
QUALIFY copy_no > 0
