-- uses: messages, message_rates
WITH numbered AS (
    SELECT message_id, row_number() OVER day AS place, lead(sent_at) OVER day AS next_sent_at
    FROM messages WINDOW day AS (PARTITION BY rate_date ORDER BY sent_at, message_id)
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY rate_date, currency, base, rate ORDER BY place) AS run
    FROM message_rates JOIN numbered USING (message_id)
)
SELECT rate_date, currency, row_number() OVER (PARTITION BY rate_date, currency ORDER BY min(place))::INT AS version_no,
       base, rate, min(sent_at) AS valid_from, last(next_sent_at ORDER BY place) AS valid_to
FROM runs GROUP BY rate_date, currency, base, rate, run
