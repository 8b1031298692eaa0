-- uses: in_sgd
SELECT *, 'withdrawal' AS side, withdrawal_amt AS amount, withdrawal_currency AS currency, withdrawal_sgd AS amount_sgd
FROM in_sgd WHERE withdrawal_amt <> 0
UNION ALL
SELECT *, 'deposit', deposit_amt, deposit_currency, deposit_sgd FROM in_sgd WHERE deposit_amt <> 0
