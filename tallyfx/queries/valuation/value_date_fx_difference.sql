-- uses: legs, prices, value_dates
SELECT month_start, l.currency, count(*) AS leg_count,
       sum(if(side = 'deposit', amount, -amount) * booked.price) AS booked_sgd,
       sum(if(side = 'deposit', amount, -amount) * settled.price) AS settled_sgd,
       settled_sgd - booked_sgd AS fx_gain_sgd
FROM legs l
JOIN value_dates ON text = value_date
JOIN prices booked ON booked.rate_date = txn_date AND booked.currency = l.currency
JOIN prices settled ON settled.rate_date = parsed AND settled.currency = l.currency
WHERE parsed <> txn_date AND l.currency <> 'SGD'
GROUP BY month_start, l.currency
