"""Bill and pay adjustments to periods that have changed since they were paid.

Paid invoices are immutable. Instead, a supplement gives each partner one additional invoice, whose lines are the
differences between the amounts currently due and the amounts billed on all earlier invoices. It is stored as a
numbered run in the payment ledger, with a label such as ``Supplement 0001`` as its period and its lines attached.

The label is the next in sequence after the supplements that the differences were computed against, and the ledger
books each label only once. As a result, neither a restart nor concurrent runs can pay a difference twice.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealertally.dimensions.partners import with_partner
from dealertally.dimensions.periods import with_period_dates
from dealertally.functions.money import TOTAL, total
from dealertally.invoicing.documents import document_rows
from dealertally.invoicing.lines import PAID_LINES, PARTNER_FIELDS, draft_lines
from dealertally.invoicing.manifest import DOCUMENT_TEXT
from dealertally.operators.joins import lookup_join, conditional_lookup_join
from dealertally.operators.numbering import (
    estimate_cardinality,
    with_row_number_and_totals,
)
from dealertally.operators.versions import first_per_key
from dealertally.payments.files import PaymentRuns, aggregate_payment_entries
from dealertally.payments.lines import payable_deposits, vendor_records
from dealertally.payments.paid import payment_ledger
from dealertally.run import Run
from dealertally.sources.scratch import ScratchFolder
from dealertally.sources.warehouse import Table

SUPPLEMENT_LINES = Table(
    "supplement_lines",
    f"""supplement int, invoice_no string, invoice_date date, account_no string, line_number int,
    corrected_period string, line_desc string, {", ".join(f"{field} string" for field in PARTNER_FIELDS)},
    value {TOTAL}, vat_percent decimal(12,4)""",
)
SUPPLEMENT_TEXT = Table("invoicing/supplement_text", DOCUMENT_TEXT.ddl, "period")

ACCOUNT_KEY = ["period", "account_no"]
_LINE_KEY = [*ACCOUNT_KEY, "line_desc"]
_LABEL_PATTERN = re.compile(r"Supplement (\d{4,})")
_DATED_DESCRIPTION_SQL = "concat_ws(' ', period, line_desc)"


class Supplements:
    """Reads the supplements booked as of construction and books the next one."""

    def __init__(self, run: Run):
        self._run = run
        self._ledger = payment_ledger(run.warehouse)
        booked = self._ledger.booked_periods()
        requested = run.settings.periods
        self._numbers = {
            label: int(match[1])
            for label in booked
            if (match := _LABEL_PATTERN.fullmatch(label))
        }
        self.paid_periods = [
            p
            for p in booked
            if p not in self._numbers and (requested is None or p in requested)
        ]

    def paid_lines(self) -> DataFrame:
        """Return the lines of the numbered invoices originally paid for the run's periods."""
        return self._ledger.pinned(PAID_LINES, self.paid_periods).dropna(
            subset="account_no"
        )

    def lines(self) -> DataFrame:
        """Return the supplement lines for the run's periods, with ``period`` set to the corrected period."""
        return self._run.in_scope(self._pinned(self._numbers))

    def differences(self) -> DataFrame:
        """Return the non-zero unbilled ``value`` (due minus billed) per paid period, account and line description.

        Each row uses the VAT rate billed for that account and period, falling back to the current rate. Periods
        with no deposits are skipped, as they are more likely to have been dropped from the export than reversed.
        """
        run = self._run.for_periods(self.paid_periods)
        columns = [*_LINE_KEY, "value", "vat_percent"]
        billed = self.paid_lines().select(columns).union(self.lines().select(columns))
        due = draft_lines(run).dropna(subset="account_no").select(columns)
        billed_rates = billed.groupBy(*ACCOUNT_KEY).agg(
            F.max("vat_percent").alias("billed_percent")
        )
        exported_periods = (
            run.in_scope(run.exports["deposits"]).select("period").distinct()
        )
        return (
            due.union(billed.withColumn("value", -F.col("value")))
            .groupBy(*_LINE_KEY)
            .agg(
                total("value").alias("value"), F.max("vat_percent").alias("vat_percent")
            )
            .where("value != 0")
            .transform(lookup_join, exported_periods, "period", "left_semi")
            .transform(lookup_join, billed_rates, ACCOUNT_KEY)
            .select(
                *_LINE_KEY,
                "value",
                F.coalesce("billed_percent", "vat_percent").alias("vat_percent"),
            )
        )

    def book_next(self) -> None:
        """Book any ``differences`` for partners that still exist as a single payment run."""
        if not self.paid_periods:
            return
        number = max(self._numbers.values(), default=0) + 1
        label = F.lit(f"Supplement {number:04}")
        by_partner = self.differences().withColumn("partner_code", F.col("account_no"))
        enriched = with_partner(
            by_partner, self._run.exports["participants"], "partner_id", *PARTNER_FIELDS
        )
        with ScratchFolder(self._run.spark) as scratch:
            differences = scratch.keep(enriched.dropna(subset="partner_id"))
            if differences.isEmpty():
                return
            lines = scratch.keep(self._as_invoices(differences, number))
            entries = scratch.keep(
                self._ledger_entries(lines).withColumn("period", label)
            )
            attached_lines = lines.withColumnRenamed(
                "period", "corrected_period"
            ).withColumn("period", label)
            due = self._run.spark.range(1, numPartitions=1).select(
                label.alias("period"), F.lit(number).alias("due")
            )
            self._ledger.append(entries, due, {SUPPLEMENT_LINES: attached_lines})

    def write_files(self) -> None:
        """Write any missing payment files for the supplements."""
        if self._numbers:
            PaymentRuns(self._run.for_periods(self._numbers)).write_files()

    def store_documents(self) -> None:
        """Store any missing supplement document text. Each line shows the dates of the period it corrects."""
        warehouse = self._run.warehouse
        if not (
            missing_labels := set(self._numbers).difference(
                warehouse.built_partitions(SUPPLEMENT_TEXT)
            )
        ):
            return
        number = F.format_string("%04d", "supplement")
        lines = (
            self._pinned(missing_labels)
            .transform(with_period_dates, self._run.exports["pay_periods"])
            .withColumns(
                {
                    "line_desc": F.expr(_DATED_DESCRIPTION_SQL),
                    "period": F.concat(F.lit("Supplement "), number),
                }
            )
        )
        document_text = document_rows(lines).withColumn(
            "file_sequence", F.substring_index("period", " ", -1)
        )
        name_columns = {
            "document_name": F.format_string(
                "SUPPLEMENT_INVOICE_PDF_%s_%s.pdf", "account_no", "file_sequence"
            ),
            "bundle_name": F.format_string(
                "SUPPLEMENT_INVOICE_PDF_%s.pdf", "file_sequence"
            ),
        }
        warehouse.add_partitions(
            SUPPLEMENT_TEXT, document_text.withColumns(name_columns)
        )

    def _pinned(self, labels: Collection[str]) -> DataFrame:
        return self._ledger.pinned(SUPPLEMENT_LINES, labels).withColumnRenamed(
            "corrected_period", "period"
        )

    def _as_invoices(self, differences: DataFrame, number: int) -> DataFrame:
        """Build one invoice per account, with line numbers and a total, identified by partner id and supplement."""
        lines = with_row_number_and_totals(
            differences,
            ["account_no"],
            [F.expr(_DATED_DESCRIPTION_SQL).asc()],
            "line_number",
            {"invoice_amount": F.col("value")},
            len(self.paid_periods)
            * (estimate_cardinality(differences, "line_desc") + 1),
        )
        header_columns = {
            "supplement": F.lit(number),
            "invoice_no": F.concat("partner_id", F.lit(f"S{number:04}")),
            "invoice_date": F.lit(self._run.settings.run_date),
        }
        return lines.withColumns(header_columns)

    def _ledger_codes(self) -> DataFrame:
        """For each invoice line, return the GL code whose amount has changed most since the period was paid."""
        columns = (
            "period",
            "partner_code AS account_no",
            "line_desc",
            "gl_code",
            "vat_code",
        )
        current = payable_deposits(self._run.for_periods(self.paid_periods)).selectExpr(
            *columns, "line_amount"
        )
        changes = (
            current.union(
                self._ledger.read(self.paid_periods).selectExpr(
                    *columns, "-line_amount"
                )
            )
            .dropna(subset="gl_code")
            .groupBy(*_LINE_KEY, "gl_code")
            .agg(
                F.abs(F.sum("line_amount")).alias("change"),
                F.max("vat_code").alias("vat_code"),
            )
        )
        max_changes = changes.groupBy(*_LINE_KEY).agg(
            F.max(F.struct("change", "gl_code", "vat_code")).alias("largest")
        )
        return max_changes.select(*_LINE_KEY, "largest.gl_code", "largest.vat_code")

    def _ledger_entries(self, lines: DataFrame) -> DataFrame:
        """Build ledger entries that pay each line once, preferring the partner's vendor record that charges VAT."""
        vendors = first_per_key(
            vendor_records(self._run), ["partner_code"], [F.desc("charges_vat")]
        )
        gl_lines = conditional_lookup_join(
            lines, self._ledger_codes(), _LINE_KEY, nulls_equal=True
        ).selectExpr(
            "partner_code",
            "invoice_no",
            "invoice_date",
            "invoice_amount",
            "line_number",
            "value AS line_amount",
            f"{_DATED_DESCRIPTION_SQL} AS line_desc",
            "gl_code",
            "vat_code",
            "vat_percent / 100 AS vat_rate",
        )
        payable = lookup_join(
            gl_lines,
            vendors.select("partner_code", "vendor_name", "payable_ref"),
            "partner_code",
        )
        null_approval = dict.fromkeys(
            ("source_file", "mail_received_time"), F.lit(None).cast("string")
        )
        return aggregate_payment_entries(payable).withColumns(
            {**null_approval, "booked_ts": F.lit(self._run.settings.run_time)}
        )
