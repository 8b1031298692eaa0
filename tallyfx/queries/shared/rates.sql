-- uses: landing_rates
SELECT rate_date, currency, base, rate FROM landing_rates WHERE landing_no = landings
