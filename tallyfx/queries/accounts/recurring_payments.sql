-- uses: legs
WITH payments AS (
    SELECT account_id, side, currency, trim(regexp_replace(lower(details), ' +', ' ', 'g'), ' ') AS description,
           txn_date, amount,
           txn_date - lag(txn_date) OVER (PARTITION BY account_id, side, currency, description ORDER BY txn_date) AS gap
    FROM legs WHERE account_id IS NOT NULL AND details IS NOT NULL AND amount > 0
)
SELECT account_id, side, currency, description, count(DISTINCT txn_date)::INT AS date_count,
       min(txn_date) AS first_date, max(txn_date) AS last_date, median(amount) AS median_amount
FROM payments GROUP BY ALL
HAVING date_count >= 4 AND 3 * count(*) FILTER (gap BETWEEN 26 AND 35) >= 2 * count(*) FILTER (gap > 0)
