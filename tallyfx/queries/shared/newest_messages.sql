-- uses: messages
SELECT rate_date, message_id FROM messages
QUALIFY row_number() OVER (PARTITION BY rate_date ORDER BY sent_at DESC, message_id DESC) = 1
