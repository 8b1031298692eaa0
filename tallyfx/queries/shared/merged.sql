-- uses: ledger, newest_changes
SELECT * EXCLUDE (received_at), NULL::BIGINT AS last_change_id FROM ledger ANTI JOIN newest_changes USING (txn_id)
UNION ALL BY NAME
SELECT * EXCLUDE (op, changed_at, change_id), change_id AS last_change_id FROM newest_changes WHERE op <> 'D'
