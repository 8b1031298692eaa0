-- uses: landings
SELECT landing_no, landings, rate_date, currency, base, rate
FROM (
    SELECT *, document ->> 'base' AS base, unnest(json_keys(document, '$.rates')) AS currency,
           TRY_CAST(unnest(json_extract_string(document, '$.rates.*')) AS DOUBLE) AS rate
    FROM landings
)
WHERE rate > 0 AND isfinite(rate) AND currency <> base
UNION ALL
SELECT landing_no, landings, rate_date, document ->> 'base', document ->> 'base', 1
FROM landings WHERE document IS NOT NULL
