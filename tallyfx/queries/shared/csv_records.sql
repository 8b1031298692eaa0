WITH split AS (
    SELECT file_name, line_text, [
        if(field IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL'), NULL, field)
        FOR field IN [
            if(regexp_full_match(raw, '"([^"]|"")*"'), replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]
    ] AS f
    FROM ledger_csv_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, ',Account_ID,')
), judged AS (
    SELECT *, len(f) = 11 AND NOT list_contains([
        regexp_full_match(f[1], '[+-]?\d+'), regexp_full_match(f[2], '[+-]?\d+'),
        coalesce(strftime(try_strptime(f[3], '%Y-%m-%d'), '%Y-%m-%d'), '') = f[3],
        regexp_full_match(f[5], '[+-]?\d+(\.0)?')
    ] || [
        regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR amount IN [f[7], f[9], f[11]]
    ], false) AS sound
    FROM split
)
SELECT file_name, line_text, g[1]::BIGINT AS txn_id, g[2]::BIGINT AS account_id, g[3]::DATE AS txn_date,
       g[4] AS details, g[5]::DECIMAL(20, 0)::BIGINT AS chq_no,
       CASE g[6] WHEN strftime(try_strptime(g[6], '%d-%m-%Y'), '%d-%m-%Y') THEN try_strptime(g[6], '%d-%m-%Y')
                 WHEN strftime(try_strptime(g[6], '%Y-%m-%d'), '%Y-%m-%d') THEN try_strptime(g[6], '%Y-%m-%d')
       END::DATE AS value_date,
       g[7]::DOUBLE AS withdrawal_amt, g[8] AS withdrawal_currency, g[9]::DOUBLE AS deposit_amt,
       g[10] AS deposit_currency, g[11]::DOUBLE AS balance_amt, if(sound, NULL, line_text) AS corrupt_line
FROM (SELECT *, if(sound, f, NULL) AS g FROM judged)
