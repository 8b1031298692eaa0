-- uses: accepted
WITH words AS (
    SELECT txn_id, account_id, txn_date, lower(unnest(regexp_extract_all(details, '[\p{L}\p{M}\p{Nd}]+'))) AS word
    FROM accepted
), terms AS (
    SELECT search_text, unnest(split(search_text, ' ')) AS word
    FROM (SELECT unnest(['late fee', 'overdue invoice', 'café', '退款']) AS search_text)
)
SELECT search_text, txn_id, account_id, txn_date, count(*)::INT AS hit_count
FROM words JOIN terms USING (word)
GROUP BY ALL HAVING count(DISTINCT word) = len(split(search_text, ' '))
