-- uses: in_sgd
SELECT month_start, coalesce(sum(withdrawal_sgd), 0) AS total_withdrawal_sgd,
       count(*) FILTER (withdrawal_amt <> 0) AS withdrawal_count,
       count(*) FILTER (withdrawal_amt <> 0 AND withdrawal_sgd IS NULL) AS unconverted_count
FROM in_sgd GROUP BY month_start
