-- uses: prices
SELECT *,
       stddev_samp(log_return) OVER (PARTITION BY currency ORDER BY rate_date RANGE INTERVAL 29 DAYS PRECEDING)
           AS volatility_30d,
       coalesce(abs(log_return) > 0.05, false) AS is_jump
FROM (
    SELECT rate_date, currency, price AS sgd_price,
           ln(price / lag(price) OVER (PARTITION BY currency ORDER BY rate_date)) AS log_return
    FROM prices WHERE currency <> 'SGD'
)
