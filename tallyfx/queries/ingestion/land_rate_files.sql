-- uses: landings
SELECT rate_date, file_name, body, landing_id, landings FROM landings WHERE landing_no = landings
