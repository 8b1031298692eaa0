-- uses: daily_balances
SELECT account_id, min(day) AS start_date, nullif(max(day), (SELECT max(day) FROM daily_balances)) + 1 AS recovered_on,
       count(*)::INT AS day_count, min(balance_amt) AS lowest_balance
FROM (
    SELECT *, day - row_number() OVER (PARTITION BY account_id ORDER BY day)::INT AS spell
    FROM daily_balances WHERE balance_amt < 0
)
GROUP BY account_id, spell
