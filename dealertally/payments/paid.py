"""Data finalized by a payment run: its ledger rows and the invoice lines they pay."""

from __future__ import annotations

from dealertally.functions.money import PAYABLE, RATE, TOTAL
from dealertally.payments.runs import RunLedger
from dealertally.sources.warehouse import Table, Warehouse

# The last two columns identify the e-mail that triggered the run, if any.
PAYMENT_LEDGER = Table(
    "payments/payment_ledger",
    f"""payment_run_number string, period string, partner_code string, invoice_no string, invoice_type string,
    invoice_date date, payable_ref string, vendor_name string, invoice_amount {PAYABLE}, line_number int,
    line_amount {TOTAL}, line_desc string, gl_code string, vat_code int, vat_rate {RATE}, booked_ts timestamp,
    source_file string, mail_received_time timestamp""",
    "payment_run_number",
)


def payment_ledger(warehouse: Warehouse) -> RunLedger:
    return RunLedger(warehouse, PAYMENT_LEDGER)


def paid_periods(warehouse: Warehouse) -> list[str]:
    return payment_ledger(warehouse).booked_periods()
