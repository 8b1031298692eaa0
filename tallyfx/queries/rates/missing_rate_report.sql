-- uses: accepted, rates
WITH written AS (
    SELECT txn_date, unnest([withdrawal_currency, deposit_currency]) AS currency,
           unnest([withdrawal_amt, deposit_amt]) AS amount
    FROM accepted
)
SELECT txn_date, w.currency, count(*) AS leg_count, sum(abs(amount)) AS gross_amount,
       CASE WHEN txn_date NOT IN (SELECT rate_date FROM rates) THEN 'no_document'
            WHEN count(tidy.rate) > 0 THEN 'spelling' ELSE 'no_rate' END AS reason
FROM written w
ANTI JOIN rates exact ON exact.rate_date = txn_date AND exact.currency = w.currency
LEFT JOIN rates tidy ON tidy.rate_date = txn_date AND tidy.currency = trim(upper(w.currency), ' ')
WHERE amount <> 0
GROUP BY txn_date, w.currency
