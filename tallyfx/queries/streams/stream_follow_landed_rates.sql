-- uses: accepted, landing_rates
WITH cycles(cycle_no, ends_at) AS (
    VALUES (1, TIMESTAMP '2024-07-01 12:00:00'), (2, TIMESTAMP '2025-01-01 12:00:00'),
           (3, TIMESTAMP '2025-06-27 12:00:00'), (4, TIMESTAMP 'infinity')
), seen AS (
    SELECT cycle_no, rate_date, max(landing_no) AS newest, arg_max(landing_id, landing_no) AS newest_id
    FROM landings JOIN rate_files USING (landing_id) JOIN cycles ON landed_at < ends_at GROUP BY ALL
), seen_prices AS (
    SELECT cycle_no, seen.rate_date, own.currency, sgd.rate / own.rate AS price
    FROM seen
    JOIN landing_rates own ON own.rate_date = seen.rate_date AND own.landing_no = newest
    JOIN landing_rates sgd ON sgd.rate_date = seen.rate_date AND sgd.landing_no = newest AND sgd.currency = 'SGD'
), converted AS (
    SELECT txn_id, txn_date, c.cycle_no, newest_id,
           if(withdrawal_amt = 0, 0, withdrawal_amt * w.price) AS withdrawal_sgd,
           if(deposit_amt = 0, 0, deposit_amt * d.price) AS deposit_sgd,
           min(c.cycle_no) OVER (PARTITION BY txn_id) AS stored_in,
           min(c.cycle_no) OVER (PARTITION BY txn_id, newest_id) AS converted_in
    FROM accepted JOIN cycles c ON received_at < ends_at
    LEFT JOIN seen ON seen.cycle_no = c.cycle_no AND seen.rate_date = txn_date
    LEFT JOIN seen_prices w ON (w.cycle_no, w.rate_date) = (c.cycle_no, txn_date) AND w.currency = upper(withdrawal_currency)
    LEFT JOIN seen_prices d ON (d.cycle_no, d.rate_date) = (c.cycle_no, txn_date) AND d.currency = upper(deposit_currency)
)
SELECT txn_id, early.txn_date, early.stored_in, early.withdrawal_sgd AS first_withdrawal_sgd,
       early.deposit_sgd AS first_deposit_sgd, late.converted_in, late.newest_id AS landing_id, late.withdrawal_sgd,
       late.deposit_sgd
FROM converted early JOIN converted late USING (txn_id)
WHERE early.cycle_no = early.stored_in AND late.cycle_no = 4
