-- uses: messages
SELECT rate_date, currency, base, rate, message_id, sent_at
FROM (
    SELECT *, unnest(json_keys(document, '$.rates')) AS currency,
           TRY_CAST(unnest(json_extract_string(document, '$.rates.*')) AS DOUBLE) AS rate
    FROM messages
)
WHERE rate > 0 AND isfinite(rate) AND currency <> base
UNION ALL
SELECT rate_date, base, base, 1, message_id, sent_at FROM messages
