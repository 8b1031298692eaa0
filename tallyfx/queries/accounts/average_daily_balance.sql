-- uses: daily_balances
SELECT account_id, date_trunc('month', day)::DATE AS month_start, count(*)::INT AS day_count,
       avg(balance_amt) AS avg_balance,
       min(balance_amt) AS min_balance, count(*) FILTER (balance_amt < 0)::INT AS overdrawn_days
FROM daily_balances GROUP BY ALL
