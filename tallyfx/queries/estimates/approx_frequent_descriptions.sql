SELECT trim(regexp_replace(lower(details), ' +', ' ', 'g'), ' ') AS description, count(*) AS estimated_count,
       sum(count(*)) OVER ()::BIGINT AS total_rows
FROM ledger_entries WHERE details IS NOT NULL
GROUP BY description QUALIFY 1000 * estimated_count >= total_rows
