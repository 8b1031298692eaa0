-- uses: in_base
SELECT txn_id, b.account_id, b.txn_date, normalized_withdrawal, normalized_deposit,
       CASE WHEN received_at < '2024-07-01' THEN 1 WHEN received_at < '2025-01-01' THEN 2 ELSE 3 END AS load_run
FROM in_base b JOIN ledger_entries USING (txn_id)
