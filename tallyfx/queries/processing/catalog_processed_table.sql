-- uses: in_base
SELECT txn_date, if(txn_date < '2025-01-01', 1, 2) AS found_in_crawl, count(*) AS row_count,
       coalesce(sum(normalized_withdrawal), 0) AS withdrawal_total,
       coalesce(sum(normalized_deposit), 0) AS deposit_total
FROM in_base GROUP BY txn_date
