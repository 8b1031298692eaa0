-- uses: in_base
SELECT txn_id, row_number() OVER (ORDER BY normalized_withdrawal DESC NULLS LAST, txn_id) AS place,
       * EXCLUDE (txn_id, base)
FROM in_base WHERE txn_date = DATE '2024-12-01'
