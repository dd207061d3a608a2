"""Audit changes to the partner attributes used by invoices and payments."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.operators.versions import latest_version, is_current_as_of
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings

TRACKED_ATTRIBUTES = [
    "lastname",
    "address1",
    "vat_number",
    "vat_location",
    "payable_ref",
    "payment_terms",
]


def _get_partner_snapshot(
    participants: DataFrame, as_of_date: date, output_col: str
) -> DataFrame:
    active_versions = participants.where(
        is_current_as_of(datetime.combine(as_of_date, time(), UTC))
    ).dropna(subset="partner_id")
    partners = latest_version(
        active_versions,
        ["partner_id"],
        ["effectivestartdate", "payeeseq", "removedate"],
    )
    return partners.select(
        "partner_id", F.struct(*TRACKED_ATTRIBUTES).alias(output_col)
    )


def participant_changes(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    since: date = date(2025, 7, 1),
) -> DataFrame:
    """List added partners, removed partners and attribute changes between ``since`` and the run date."""
    participants = Run.open(spark, source_dir, settings).exports["participants"]
    change_type = (
        F.when(F.isnull("before"), "ADDED")
        .when(F.isnull("after"), "REMOVED")
        .otherwise("CHANGED")
    )

    def build_diff_sql(attribute: str, label: str) -> str:
        return f"struct('{label}' AS attribute, before.{attribute} AS old_value, after.{attribute} AS new_value)"

    attribute_diffs = F.expr(
        f"array({', '.join(build_diff_sql(name, name) for name in TRACKED_ATTRIBUTES)})"
    )
    partner_diff = F.expr(f"array({build_diff_sql('lastname', 'partner')})")
    return (
        _get_partner_snapshot(participants, since, "before")
        .join(
            _get_partner_snapshot(participants, settings.run_date, "after"),
            "partner_id",
            "full",
        )
        .select(
            "partner_id",
            change_type.alias("change"),
            F.inline(
                F.when(change_type == "CHANGED", attribute_diffs).otherwise(
                    partner_diff
                )
            ),
        )
        .where("change <> 'CHANGED' OR old_value IS DISTINCT FROM new_value")
        .select("partner_id", "attribute", "change", "old_value", "new_value")
    )
