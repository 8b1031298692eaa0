-- uses: legs
SELECT month_start, currency,
       coalesce(nullif(regexp_extract(
           trim(regexp_replace(lower(details), ' +', ' ', 'g'), ' '),
           '^(atm cash|balance enquiry|card check|card|cheque|fx deal|giro salary|giro|interest credit|inward|late fee'
           || '|online|payout|qr pay|refund|service fee|settlement|trf from|trf to)( |$)', 1), ''), 'other') AS channel,
       side, count(*) AS leg_count, count(*) - count(amount_sgd) AS unconverted_legs,
       coalesce(sum(amount_sgd), 0) AS total_sgd
FROM legs GROUP BY ALL
