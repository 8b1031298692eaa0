-- uses: landings, rates
WITH calendar AS (
    SELECT unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS rate_date FROM ledger_entries
), lacking AS (
    SELECT rate_date, rate_date - row_number() OVER (ORDER BY rate_date)::INT AS gap
    FROM calendar ANTI JOIN rates USING (rate_date)
)
SELECT rate_date, if(rate_date IN (SELECT rate_date FROM landings), 'unreadable', 'no_file') AS reason,
       (SELECT count(*) FROM ledger_entries WHERE txn_date = rate_date) AS ledger_rows,
       min(rate_date) OVER (PARTITION BY gap) AS gap_start, count(*) OVER (PARTITION BY gap)::INT AS gap_days
FROM lacking
