-- The landings named after a date, each with its document if that is readable.
SELECT landing_id, file_name, body, try_strptime(file_name, '%Y-%m-%d.json')::DATE AS rate_date,
       CASE WHEN json_type(TRY_CAST(body AS JSON), '$.base') = 'VARCHAR'
             AND json_type(TRY_CAST(body AS JSON), '$.rates') = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS document,
       row_number() OVER (PARTITION BY file_name ORDER BY landed_at, landing_id) AS landing_no,
       count(*) OVER (PARTITION BY file_name) AS landings
FROM rate_files
WHERE strftime(rate_date, '%Y-%m-%d.json') = file_name
