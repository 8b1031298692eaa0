-- uses: legs
WITH per_currency AS (
    SELECT account_id, currency, sum(abs(amount_sgd)) AS turnover, count(*) AS leg_count
    FROM legs WHERE account_id IS NOT NULL AND amount_sgd IS NOT NULL GROUP BY ALL
)
SELECT account_id, sum(turnover) AS turnover_sgd,
       sum(if(currency = 'SGD', turnover, 0)) / turnover_sgd AS sgd_share,
       sum(if(currency = 'USD', turnover, 0)) / turnover_sgd AS usd_share,
       sum(if(currency = 'INR', turnover, 0)) / turnover_sgd AS inr_share,
       sum(if(currency = 'EUR', turnover, 0)) / turnover_sgd AS eur_share,
       sum(if(currency = 'GBP', turnover, 0)) / turnover_sgd AS gbp_share,
       sum(if(currency IN ('SGD', 'USD', 'INR', 'EUR', 'GBP'), 0, turnover)) / turnover_sgd AS other_share,
       count(*)::INT AS currency_count, first(currency ORDER BY leg_count DESC, currency) AS main_currency
FROM per_currency GROUP BY account_id
