-- Each readable message once.
SELECT message_id, sent_at, payload, document, document ->> 'base' AS base,
       try_strptime(document ->> 'date', '%Y-%m-%d')::DATE AS rate_date
FROM (SELECT DISTINCT *, TRY_CAST(payload AS JSON) AS document FROM rate_messages)
WHERE json_type(document, '$.base') = 'VARCHAR' AND json_type(document, '$.rates') = 'OBJECT'
  AND strftime(rate_date, '%Y-%m-%d') = (document ->> 'date')
