-- uses: legs, prices
WITH daily AS (
    SELECT currency, txn_date, sum(if(side = 'deposit', cents, 0)) AS inflow,
           sum(if(side = 'withdrawal', cents, 0)) AS outflow
    FROM (SELECT *, amount::VARCHAR::DECIMAL(26, 2) AS cents FROM legs) GROUP BY ALL
)
SELECT d.currency, txn_date, inflow::DOUBLE AS inflow, outflow::DOUBLE AS outflow,
       sum(d.inflow - d.outflow) OVER (PARTITION BY d.currency ORDER BY txn_date)::DOUBLE AS net_position,
       net_position * price AS position_sgd
FROM daily d LEFT JOIN prices p ON rate_date = txn_date AND p.currency = d.currency
