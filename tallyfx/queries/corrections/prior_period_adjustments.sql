-- uses: prices
WITH states AS (
    SELECT *, received_at AS known_from FROM ledger_entries
    UNION ALL BY NAME
    SELECT DISTINCT *, changed_at AS known_from FROM ledger_changes WHERE op <> 'D'
), judged AS (
    SELECT *, last_day(txn_date) + 6 AS closed_at,
           if(NOT isnan(withdrawal_amt), withdrawal_amt, 0) AS taken,
           if(NOT isnan(deposit_amt), deposit_amt, 0) AS paid,
           (
               SELECT min(c.changed_at) FROM ledger_changes c
               WHERE c.txn_id = s.txn_id AND (s.op IS NULL OR (c.changed_at, c.change_id) > (s.changed_at, s.change_id))
           ) AS replaced_at
    FROM states s
), valued AS (
    SELECT txn_date, coalesce(paid * d.price, 0) - coalesce(taken * w.price, 0) AS net, replaced_at IS NULL AS is_now,
           known_from < closed_at AND coalesce(replaced_at >= closed_at, true) AS at_close,
           op IS NULL AND known_from >= closed_at AS is_late
    FROM judged
    LEFT JOIN prices w ON w.rate_date = txn_date AND w.currency = upper(withdrawal_currency)
    LEFT JOIN prices d ON d.rate_date = txn_date AND d.currency = upper(deposit_currency)
    WHERE txn_date IS NOT NULL AND (taken = 0 OR withdrawal_currency IS NOT NULL)
      AND (paid = 0 OR deposit_currency IS NOT NULL)
)
SELECT date_trunc('month', txn_date)::DATE AS month_start, count(*) FILTER (at_close) AS rows_at_close,
       count(*) FILTER (is_now) AS rows_now, sum(if(at_close, net, 0)) AS net_at_close_sgd,
       sum(if(is_late, net, 0)) AS late_rows_sgd,
       sum(if(is_now, net, 0)) - net_at_close_sgd - late_rows_sgd AS corrections_sgd,
       sum(if(is_now, net, 0)) AS net_now_sgd
FROM valued GROUP BY month_start
