-- uses: accepted
WITH layers AS (
    SELECT unnest(['bronze', 'silver']) AS layer, account_id, txn_date FROM accepted
    UNION ALL SELECT 'quarantine', account_id, txn_date FROM checked WHERE status <> 'accepted'
    UNION ALL SELECT DISTINCT 'gold', account_id, month_start FROM accepted WHERE account_id IS NOT NULL
), expired AS (
    SELECT account_id AS erased FROM checked GROUP BY ALL HAVING max(txn_date) < DATE '2025-01-01'
)
SELECT layer, coalesce(strftime(txn_date, '%Y-%m'), 'undated') AS period, count(*) AS rows_before,
       count(*) - count(erased) AS rows_after, count(DISTINCT erased) AS accounts_erased
FROM layers LEFT JOIN expired ON erased = account_id
GROUP BY ALL
