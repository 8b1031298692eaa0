-- uses: message_rates, newest_messages
SELECT * FROM message_rates SEMI JOIN newest_messages USING (message_id)
