"""Per-deployment and per-run configuration."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime


@dataclass(frozen=True)
class Settings:
    """Run parameters. Jobs never read the system clock, so the same settings produce the same results.

    Attributes:
        run_time: Used to timestamp stored rows, date invoices and distinguish a retry from a new run.
        periods: Labels of the periods to rebuild reports for; ``None`` rebuilds all periods.
        warehouse: Root folder of the stored tables; ``None`` uses a new one under the checkpoint folder.
        source_format: Spark data source format of the exports, also used as their file extension. With
            ``table``, a job's ``source_dir`` is the name of a catalog database.
        from_last_load: Read the current warehouse tables published by the last load instead of the exports.
        transaction_buckets: Number of buckets a load writes credits and sales into; ``None`` disables bucketing.
            Bucketing shuffles both tables and uses one task per bucket, so it suits many single-period jobs per load.
        further_dimensions: Additional exports to stage, publish and copy for BI, using their source schemas.
        registered_events_only: Report only events listed in ``event_types``. Always on for a close and the extracts.
        inbox: Folder of JSON approval e-mails; ``None`` reads the ``approval_emails`` export.
        archive: Folder for processed e-mails, on the inbox's file system; ``None`` uses ``<inbox>/archive``.
        sender: Name of the sending system in the dealer extracts.
        currency: Currency code in the payment file.
        approval_subject: Subject text that identifies an e-mail as a payment approval.
        banners: E-mail lines containing any of these are dropped.
        sign_offs: An e-mail line starting with any of these marks the end of the message.
        sub_brand: Name of the sub-brand, if any, as it appears in event and credit codes.
        latest_period_only: Date dealer details using only a period's latest version instead of once per version.
        unpaid_only: Check only sales without a positive credit in the exception report.
        volume_bonus_feed: Feed whose deposits supply the volume bonus in both commission summaries.
        contract_partner_prefix: Prefix for the partner code in the contract economics report.
        publish_invoice_lines: Whether invoice lines are copied to the dashboards.
    """

    run_time: datetime = datetime(2026, 5, 20, 8, tzinfo=UTC)
    periods: tuple[str, ...] | None = None
    warehouse: str | None = None
    source_format: str = "parquet"
    from_last_load: bool = False
    transaction_buckets: int | None = None
    further_dimensions: tuple[str, ...] = ()
    registered_events_only: bool = False
    inbox: str | None = None
    archive: str | None = None
    sender: str = "DEALERTALLY"
    currency: str = "GBP"
    approval_subject: str = "Commission Payment File Generation"
    banners: tuple[str, ...] = (
        "caution",
        "external email",
        "email-disclaimer",
        "proprietary and confidential",
    )
    sign_offs: tuple[str, ...] = (
        "thanks",
        "regards",
        "best regards",
        "kind regards",
        "this message",
        "this email",
        "this e-mail",
        "this transmission",
        "disclaimer",
        "registered in england",
    )
    sub_brand: str | None = None
    latest_period_only: bool = False
    unpaid_only: bool = False
    volume_bonus_feed: str = "PAYG"
    contract_partner_prefix: str = "IP_"
    publish_invoice_lines: bool = True

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")
        if isinstance(self.periods, str):
            raise TypeError("periods is a tuple of labels, not a single label")

    @property
    def run_date(self) -> date:
        return self.run_time.date()


DEFAULTS = Settings()
