-- uses: legs, prices
WITH monthly AS (
    SELECT month_start, side, currency, sum(amount) AS amount, sum(amount_sgd) AS actual_sgd
    FROM legs WHERE amount_sgd IS NOT NULL GROUP BY ALL
)
SELECT m.*,
       m.amount * (
           SELECT avg(price) FROM prices p
           WHERE p.currency = m.currency AND date_trunc('month', rate_date) = m.month_start - INTERVAL 1 MONTH
       ) AS constant_sgd,
       earlier.actual_sgd AS previous_sgd
FROM monthly m LEFT JOIN monthly earlier
  ON earlier.side = m.side AND earlier.currency = m.currency AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
