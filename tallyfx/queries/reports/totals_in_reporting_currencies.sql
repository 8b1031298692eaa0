-- uses: legs, rates
SELECT month_start, target_currency,
       coalesce(sum(amount / own.rate * target.rate) FILTER (side = 'withdrawal'), 0) AS withdrawals,
       coalesce(sum(amount / own.rate * target.rate) FILTER (side = 'deposit'), 0) AS deposits,
       count(*) FILTER (own.rate IS NULL OR target.rate IS NULL) AS unconverted_legs
FROM (SELECT *, unnest(['EUR', 'GBP', 'INR', 'SGD', 'USD']) AS target_currency FROM legs) l
LEFT JOIN rates own ON own.rate_date = txn_date AND own.currency = l.currency
LEFT JOIN rates target ON target.rate_date = txn_date AND target.currency = target_currency
GROUP BY ALL
