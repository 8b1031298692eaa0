-- uses: rates
SELECT rate_date, own.currency, sgd.rate / own.rate AS price
FROM rates own JOIN rates sgd USING (rate_date)
WHERE sgd.currency = 'SGD'
