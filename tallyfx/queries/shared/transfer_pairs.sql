-- uses: legs
WITH halves AS (
    SELECT regexp_extract(details, ' REF ([A-Za-z0-9]*)', 1) AS transfer_ref, *
    FROM legs
    WHERE account_id IS NOT NULL AND amount > 0 AND transfer_ref <> ''
      AND starts_with(details, if(side = 'withdrawal', 'TRF TO ', 'TRF FROM '))
    QUALIFY row_number() OVER (PARTITION BY transfer_ref, side ORDER BY txn_id) = 1
)
SELECT transfer_ref,
       CASE WHEN i.txn_id IS NULL THEN 'out_only' WHEN o.txn_id IS NULL THEN 'in_only' ELSE 'matched' END AS status,
       o.txn_id AS out_txn_id, o.account_id AS payer_id, o.txn_date AS sent_on, o.amount_sgd AS sent_sgd,
       i.txn_id AS in_txn_id, i.account_id AS payee_id, i.txn_date AS credited_on, i.amount_sgd AS credited_sgd
FROM (FROM halves WHERE side = 'withdrawal') o FULL JOIN (FROM halves WHERE side = 'deposit') i USING (transfer_ref)
