-- uses: csv_records
SELECT * EXCLUDE (file_name, line_text) REPLACE (chq_no::DOUBLE AS chq_no, value_date::VARCHAR AS value_date),
       CASE WHEN corrupt_line IS NOT NULL THEN 'corrupt' WHEN txn_id IS NULL THEN 'unnumbered'
            WHEN row_number() OVER (PARTITION BY txn_id ORDER BY file_name, line_text) > 1 THEN 'repeated'
            ELSE 'imported' END AS status
FROM csv_records
