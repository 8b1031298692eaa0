-- uses: transfer_pairs
WITH RECURSIVE reach (account_id, is_defaulter, reached_on) AS (
    SELECT account_id, true, applied_on FROM loan_applications WHERE account_id IS NOT NULL AND defaulted = 1
    UNION
    SELECT payee_id, false, greatest(sent_on, credited_on)
    FROM reach JOIN transfer_pairs ON payer_id = account_id AND payer_id <> payee_id AND sent_on >= reached_on
)
SELECT account_id, bool_or(is_defaulter) AS is_defaulter, min(reached_on) AS reached_on FROM reach GROUP BY account_id
