-- uses: in_sgd
WITH monthly AS (
    SELECT account_id, coalesce(sum(deposit_sgd), 0) AS deposits
    FROM in_sgd WHERE account_id IS NOT NULL GROUP BY account_id, month_start
)
SELECT account_id, row_number() OVER (ORDER BY avg(deposits) DESC, account_id)::INT AS place,
       avg(deposits) AS avg_monthly_deposit_sgd, count(*)::INT AS active_months
FROM monthly GROUP BY account_id QUALIFY place <= 20
