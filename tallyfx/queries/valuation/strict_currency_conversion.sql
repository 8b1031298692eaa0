-- uses: ledger, rates
WITH amounts AS (
    SELECT txn_id, txn_date, unnest(['withdrawal', 'deposit']) AS side, unnest([withdrawal_amt, deposit_amt]) AS amount,
           upper(unnest([withdrawal_currency, deposit_currency])) AS currency
    FROM ledger
)
SELECT txn_id, side, amount, a.currency, amount / rate AS normalized_amount,
       CASE WHEN txn_date IS NULL OR txn_date NOT IN (SELECT rate_date FROM rates) THEN 'unknown_date'
            WHEN rate IS NULL THEN 'unknown_currency' END AS failure
FROM amounts a LEFT JOIN rates r ON rate_date = txn_date AND r.currency = a.currency
WHERE amount IS NOT NULL
