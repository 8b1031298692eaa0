-- uses: legs, prices
WITH first_prices AS (
    SELECT currency, arg_min(price, rate_date) AS first_price FROM prices GROUP BY ALL
), flows AS (
    SELECT l.currency, month_start, if(side = 'deposit', 1, -1) * amount::VARCHAR::DECIMAL(26, 2) AS flow,
           coalesce(price, first_price) AS known_price, rate_date IS DISTINCT FROM txn_date AS unpriced
    FROM legs l
    ASOF LEFT JOIN prices p ON p.currency = l.currency AND txn_date >= rate_date
    LEFT JOIN first_prices f ON f.currency = l.currency
    WHERE l.currency <> 'SGD'
), horizon AS (
    SELECT greatest((SELECT max(month_start) FROM flows), max(rate_date)) AS final_day FROM prices WHERE currency <> 'SGD'
), months AS (
    SELECT currency, unnest(generate_series(min(month_start), max(final_day), INTERVAL 1 MONTH))::DATE AS month_start
    FROM flows, horizon GROUP BY currency
), month_ends AS (
    SELECT m.*, coalesce(price, first_price) AS closing_price
    FROM months m
    ASOF LEFT JOIN prices p ON p.currency = m.currency AND last_day(month_start) >= rate_date
    LEFT JOIN first_prices f ON f.currency = m.currency
), positions AS (
    SELECT m.*, sum(if(f.month_start = m.month_start, flow, 0) * known_price) AS net_flow_sgd,
           count(*) FILTER (f.month_start = m.month_start AND unpriced) AS unpriced_legs,
           sum(flow)::DOUBLE AS net_position, net_position * closing_price AS position_sgd
    FROM month_ends m JOIN flows f ON f.currency = m.currency AND f.month_start <= m.month_start
    GROUP BY m.currency, m.month_start, closing_price
)
SELECT *, position_sgd - lag(position_sgd, 1, 0) OVER (PARTITION BY currency ORDER BY month_start) - net_flow_sgd
          AS revaluation_gain_sgd
FROM positions
