-- uses: in_sgd
SELECT account_id, window_start, count(*) AS withdrawal_count, coalesce(sum(withdrawal_sgd), 0) AS total_sgd
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, received_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM in_sgd WHERE account_id IS NOT NULL AND withdrawal_amt > 0
)
GROUP BY ALL HAVING count(*) >= 5
