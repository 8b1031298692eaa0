-- uses: legs, prices
WITH positions AS (
    SELECT account_id, currency,
           sum(if(side = 'deposit', 1, -1) * amount::VARCHAR::DECIMAL(26, 2))::DOUBLE * latest AS worth
    FROM legs JOIN (SELECT currency, arg_max(price, rate_date) AS latest FROM prices GROUP BY ALL) USING (currency)
    WHERE account_id IS NOT NULL AND currency <> 'SGD'
    GROUP BY account_id, currency, latest
), scenarios AS (
    SELECT DISTINCT rate_date FROM prices WHERE rate_date - 1 IN (SELECT rate_date FROM prices)
), losses AS (
    SELECT account_id, -sum(worth * coalesce(today.price / eve.price - 1, 0)) AS loss
    FROM positions p CROSS JOIN scenarios s
    LEFT JOIN prices today ON today.currency = p.currency AND today.rate_date = s.rate_date
    LEFT JOIN prices eve ON eve.currency = p.currency AND eve.rate_date = s.rate_date - 1
    GROUP BY account_id, s.rate_date
), worst AS (
    SELECT * FROM losses
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY loss DESC) <= (SELECT ceil(count(*) / 20) FROM scenarios)
)
SELECT account_id, gross_exposure_sgd, min(loss) AS var_95_sgd, avg(loss) AS shortfall_sgd
FROM (SELECT account_id, sum(abs(worth)) AS gross_exposure_sgd FROM positions GROUP BY ALL)
LEFT JOIN worst USING (account_id)
GROUP BY ALL
