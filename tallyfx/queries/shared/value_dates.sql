-- Each text that is exactly a date in one of the ledger's two formats.
SELECT DISTINCT value_date AS text, 'day_first' AS value_format, try_strptime(text, '%d-%m-%Y')::DATE AS parsed
FROM ledger_entries WHERE strftime(parsed, '%d-%m-%Y') = text AND year(parsed) > 0
UNION ALL
SELECT DISTINCT value_date AS text, 'iso', try_strptime(text, '%Y-%m-%d')::DATE AS parsed
FROM ledger_entries WHERE strftime(parsed, '%Y-%m-%d') = text AND year(parsed) > 0
