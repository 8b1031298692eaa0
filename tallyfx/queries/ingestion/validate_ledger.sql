-- uses: checked
SELECT * EXCLUDE (received_at) FROM checked
