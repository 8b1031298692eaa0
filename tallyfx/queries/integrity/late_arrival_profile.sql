SELECT date_trunc('month', txn_date)::DATE AS month_start, count(*) AS row_count,
       count(*) FILTER (lag > 0) AS late_count,
       list(lag ORDER BY lag) FILTER (lag > 0)[(50 * late_count + 99) // 100] AS median_lag,
       list(lag ORDER BY lag) FILTER (lag > 0)[(95 * late_count + 99) // 100] AS p95_lag,
       max(lag) FILTER (lag > 0) AS max_lag, count(DISTINCT (txn_date, lag)) FILTER (lag > 0) AS reopenings
FROM (SELECT txn_date, (received_at::DATE - txn_date)::INT AS lag FROM ledger_entries WHERE txn_date IS NOT NULL)
GROUP BY 1
