-- uses: landings
WITH invalid AS (
    SELECT landing_id, string_agg(code, ',' ORDER BY code) AS codes
    FROM (
        SELECT landing_id, unnest(json_keys(document, '$.rates')) AS code,
               TRY_CAST(unnest(json_extract_string(document, '$.rates.*')) AS DOUBLE) AS rate
        FROM landings
    )
    WHERE (rate > 0 AND isfinite(rate)) IS NOT TRUE GROUP BY landing_id
)
SELECT landing_id, f.file_name,
       CASE WHEN rate_date IS NULL THEN 'ignored' WHEN document IS NULL THEN 'unreadable' ELSE 'readable' END AS status,
       coalesce(landing_no = l.landings, false) AS is_current,
       CASE WHEN document IS NULL THEN NULL WHEN (document ->> 'date') IS NULL THEN 'absent'
            WHEN (document ->> 'date') = rate_date::VARCHAR THEN 'equal' ELSE 'different' END AS date_check,
       len(json_keys(document, '$.rates'))::INT AS listed_count,
       if(document IS NULL, NULL, coalesce(codes, '')) AS invalid_codes,
       if(document IS NULL, NULL, coalesce(array_to_string([
           code FOR code IN ['EUR', 'GBP', 'INR', 'SGD', 'USD']
           IF NOT list_contains(json_keys(document, '$.rates'), code) AND code <> (document ->> 'base')
       ], ','), '')) AS lacking_codes
FROM rate_files f LEFT JOIN landings l USING (landing_id) LEFT JOIN invalid USING (landing_id)
