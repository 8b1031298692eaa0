-- uses: checked
WITH days AS (
    SELECT txn_date, count(txn_id) AS row_count, count(*) FILTER (status = 'rejected') AS rejected_count
    FROM (SELECT unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS txn_date FROM checked)
    LEFT JOIN checked USING (txn_date)
    GROUP BY txn_date
), compared AS (
    SELECT d.*, if(count(*) >= 4, median(e.row_count), NULL) AS weekday_rows,
           median(d.row_count) OVER (
               PARTITION BY day(d.txn_date) ORDER BY d.txn_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
           ) AS day_of_month_rows,
           if(count(*) >= 4, d.row_count * sum(e.rejected_count) / nullif(sum(e.row_count), 0), NULL)
               AS expected_rejections
    FROM days d LEFT JOIN days e ON d.txn_date - e.txn_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY d.txn_date, d.row_count, d.rejected_count
)
SELECT *, CASE WHEN weekday_rows IS NULL THEN 'no_history'
               WHEN 2 * row_count < weekday_rows THEN 'short'
               WHEN row_count > 2 * greatest(weekday_rows, day_of_month_rows) THEN 'swollen'
               WHEN rejected_count > expected_rejections + 4 * sqrt(expected_rejections + 1) THEN 'many_rejections'
               ELSE 'normal' END AS verdict
FROM compared
