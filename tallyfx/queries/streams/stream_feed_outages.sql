-- uses: messages
WITH silences AS (
    SELECT lag(sent_at) OVER (ORDER BY sent_at) AS silent_from, sent_at AS silent_until
    FROM messages QUALIFY silent_until > silent_from + INTERVAL 12 HOURS
)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
       (SELECT count(DISTINCT message_id) FROM rate_messages WHERE sent_at > silent_from AND sent_at < silent_until)
           AS unreadable_count
FROM silences
