-- uses: value_dates
SELECT txn_id, txn_date, parsed AS value_date,
       if(e.value_date IS NULL, 'missing', coalesce(value_format, 'unreadable')) AS value_format,
       (parsed - txn_date)::INT AS settlement_days, strftime(txn_date, '%d.%m.%y') AS date_label
FROM ledger_entries e LEFT JOIN value_dates ON text = e.value_date
