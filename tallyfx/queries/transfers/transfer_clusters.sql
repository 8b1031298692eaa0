-- uses: transfer_pairs
WITH RECURSIVE links AS (
    SELECT payer_id AS account_id, payee_id AS partner FROM transfer_pairs WHERE payer_id <> payee_id
    UNION
    SELECT payee_id, payer_id FROM transfer_pairs WHERE payer_id <> payee_id
), reach (account_id, origin) AS (
    SELECT account_id, account_id FROM links GROUP BY account_id HAVING account_id < min(partner)
    UNION
    SELECT partner, origin FROM reach JOIN links USING (account_id) WHERE origin < partner
)
SELECT account_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size, partner_count
FROM reach JOIN (SELECT account_id, count(*) AS partner_count FROM links GROUP BY account_id) USING (account_id)
GROUP BY account_id, partner_count
