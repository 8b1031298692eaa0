-- uses: in_sgd
SELECT month_start, withdrawal_currency AS sold_currency, deposit_currency AS bought_currency, count(*) AS deal_count,
       count(*) - count(withdrawal_sgd - deposit_sgd) AS unpriced_deals,
       count(*) FILTER (deposit_sgd > withdrawal_sgd) AS losing_deals,
       coalesce(sum(withdrawal_sgd) FILTER (deposit_sgd IS NOT NULL), 0) AS sold_sgd,
       coalesce(sum(withdrawal_sgd - deposit_sgd), 0) AS margin_sgd, margin_sgd / nullif(sold_sgd, 0) AS margin_rate
FROM in_sgd
WHERE withdrawal_amt > 0 AND deposit_amt > 0 AND withdrawal_currency <> deposit_currency
GROUP BY month_start, withdrawal_currency, deposit_currency
