-- uses: csv_records
SELECT * EXCLUDE (file_name, line_text) FROM csv_records
