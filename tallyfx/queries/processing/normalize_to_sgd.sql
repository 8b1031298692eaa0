-- uses: in_sgd
SELECT * EXCLUDE (chq_no, value_date, received_at, month_start) FROM in_sgd
