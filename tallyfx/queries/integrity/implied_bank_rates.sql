-- uses: ledger, prices
WITH originals AS (
    SELECT *, coalesce(withdrawal_amt, 0) AS taken, coalesce(deposit_amt, 0) AS paid_in
    FROM ledger WHERE account_id IS NOT NULL AND txn_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, txn_date, details, chq_no, value_date, withdrawal_amt, withdrawal_currency,
                     deposit_amt, deposit_currency, balance_amt
        ORDER BY received_at, txn_id
    ) = 1
), moves AS (
    SELECT *, upper(if(taken <> 0, withdrawal_currency, deposit_currency)) AS currency,
           balance_amt - lag(balance_amt) OVER (PARTITION BY account_id ORDER BY txn_date, txn_id) AS moved
    FROM originals
), implied AS (
    SELECT txn_date, currency, count(*) AS observation_count, median(moved / (paid_in - taken)) AS implied_price
    FROM moves WHERE (taken <> 0) <> (paid_in <> 0) AND currency <> 'SGD' AND moved IS NOT NULL GROUP BY ALL
)
SELECT i.*, price AS file_price, implied_price / price AS price_ratio
FROM implied i LEFT JOIN prices p ON rate_date = txn_date AND p.currency = i.currency
