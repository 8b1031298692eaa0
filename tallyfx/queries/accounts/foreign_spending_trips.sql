-- uses: legs
WITH spending AS (
    SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY account_id, currency ORDER BY txn_date) AS gap
    FROM legs WHERE account_id IS NOT NULL AND side = 'withdrawal' AND amount > 0
), homes AS (
    SELECT account_id, currency AS home_currency FROM spending GROUP BY account_id, currency
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, currency) = 1
), runs AS (
    SELECT *, count(*) FILTER (gap > 5) OVER (PARTITION BY account_id, currency ORDER BY txn_date) AS run FROM spending
)
SELECT account_id, currency, min(txn_date) AS start_date, max(txn_date) AS end_date, home_currency,
       count(*) AS withdrawal_count, coalesce(sum(amount_sgd), 0) AS spent_sgd
FROM runs JOIN homes USING (account_id)
WHERE currency <> home_currency
GROUP BY account_id, currency, home_currency, run HAVING count(*) >= 3
