-- uses: in_base
SELECT * EXCLUDE (details, balance_amt, base) FROM in_base WHERE txn_date IN (DATE '2025-06-26', DATE '2025-06-27')
