-- uses: legs
WITH by_period AS (
    SELECT *, unnest([strftime(txn_date, '%Y-%m'), strftime(txn_date, '%Y'), '(all)']) AS period_label FROM legs
), by_currency AS (
    SELECT * REPLACE (unnest([currency, '(all)']) AS currency) FROM by_period
), by_side AS (
    SELECT * REPLACE (unnest([side, '(all)']) AS side) FROM by_currency
)
SELECT period_label, currency, side, count(*) AS leg_count, count(*) - count(amount_sgd) AS unconverted_legs,
       coalesce(sum(amount_sgd), 0) AS total_sgd, count(DISTINCT account_id) AS account_count
FROM by_side GROUP BY ALL
