-- uses: in_base
SELECT * FROM in_base
