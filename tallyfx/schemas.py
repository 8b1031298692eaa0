"""Explicit schemas. Nothing is inferred, which prevents schema drift between deliveries."""

SIDES = ("withdrawal", "deposit")
REPORTING_CURRENCY = "SGD"
MAIN_CURRENCIES = ("EUR", "GBP", "INR", "SGD", "USD")

MONEY_FIELDS = (
    "withdrawal_amt",
    "withdrawal_currency",
    "deposit_amt",
    "deposit_currency",
)
# The business columns of a posting, excluding txn_id.
LEDGER_FIELDS = (
    "account_id",
    "txn_date",
    "details",
    "chq_no",
    "value_date",
    *MONEY_FIELDS,
    "balance_amt",
)
POSTING_COLUMNS = ("txn_id", *LEDGER_FIELDS)

# A posting as the source system sends it: the cheque number is a float and the value date is free text.
RAW_POSTING_SCHEMA = """
    txn_id BIGINT, account_id BIGINT, txn_date DATE, details STRING, chq_no DOUBLE, value_date STRING,
    withdrawal_amt DOUBLE, withdrawal_currency STRING, deposit_amt DOUBLE, deposit_currency STRING, balance_amt DOUBLE
"""
TYPED_POSTING_SCHEMA = """
    txn_id BIGINT, account_id BIGINT, txn_date DATE, details STRING, chq_no BIGINT, value_date DATE,
    withdrawal_amt DOUBLE, withdrawal_currency STRING, deposit_amt DOUBLE, deposit_currency STRING, balance_amt DOUBLE
"""
VALIDATION_RESULT_SCHEMA = (
    "withdrawal_flag BOOLEAN, deposit_flag BOOLEAN, status STRING"
)

LEDGER_ENTRIES_SCHEMA = f"{RAW_POSTING_SCHEMA}, received_at TIMESTAMP_NTZ"
TYPED_ENTRIES_SCHEMA = f"{TYPED_POSTING_SCHEMA}, received_at TIMESTAMP_NTZ"
LEDGER_CHANGES_SCHEMA = (
    f"change_id BIGINT, op STRING, changed_at TIMESTAMP_NTZ, {RAW_POSTING_SCHEMA}"
)
LEDGER_CSV_LINES_SCHEMA = (
    "line_id BIGINT, file_name STRING, line_no INT, line_text STRING"
)
RATE_FILES_SCHEMA = (
    "landing_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, body STRING"
)
RATE_MESSAGES_SCHEMA = "message_id BIGINT, sent_at TIMESTAMP_NTZ, payload STRING"
LOAN_APPLICATIONS_SCHEMA = "application_id BIGINT, account_id BIGINT, applied_on DATE, amount_sgd DOUBLE, defaulted INT"
TXN_CATEGORIES_SCHEMA = "txn_id BIGINT, category STRING"

# All valid rates for one date, quoted as units of each currency per unit of the base currency.
RATE_SHEET_SCHEMA = "rate_date DATE, base STRING, rates MAP<STRING, DOUBLE>"
MESSAGE_SHEET_SCHEMA = f"{RATE_SHEET_SCHEMA}, sent_at TIMESTAMP_NTZ, message_id BIGINT"


def build_converted_amounts_schema(target_currency: str | None = None) -> str:
    """Return the DDL for the columns added by conversion to the target currency (default: the day's base currency)."""
    if target_currency:
        return ", ".join(f"`{side}_{target_currency.lower()}` DOUBLE" for side in SIDES)
    return """
        base STRING, withdrawal_rate DOUBLE, deposit_rate DOUBLE,
        normalized_withdrawal DOUBLE, normalized_deposit DOUBLE
    """
