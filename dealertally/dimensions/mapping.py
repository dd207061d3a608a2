"""The credit mapping: from event type and credit type to earning group, line of business and service."""

from __future__ import annotations

import calendar
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.dimensions.classifiers import CREDIT_MAPPINGS
from dealertally.functions.periods import shift_month
from dealertally.functions.text import normalize_code
from dealertally.functions.times import first_midnight_from
from dealertally.operators.versions import is_live, is_current_as_of
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.exports import Exports
from dealertally.sources.warehouse import Table, Warehouse

HISTORY_MONTHS = 5

MAPPING = Table(
    "dimensions/lob_mapping",
    """classifierid string, credit_type string, event_type string, earning_code string,
    earning_group string, lob string, bus_service_type string, business_type string,
    business_event string, effectivestartdate date, effectiveenddate date""",
)
MAPPING_HISTORY = Table(
    "dimensions/lob_mapping_history",
    f"snapshot_date date, {MAPPING.ddl}",
    "snapshot_date",
)

_COLUMN_ALIASES = {
    "name": "credit_type",
    "genericattribute1": "event_type",
    "genericattribute2": "earning_code",
    "genericattribute3": "earning_group",
    "genericattribute4": "lob",
    "genericattribute5": "bus_service_type",
    "genericattribute6": "business_type",
    "genericattribute7": "business_event",
}


def _join_entry_versions(exports: Exports, version_filter: Column) -> DataFrame:
    """Join classifier versions to credit mapping membership versions, applying ``version_filter`` to both."""
    memberships = (
        exports["category_classifiers"]
        .where(version_filter & (normalize_code("tree_name") == CREDIT_MAPPINGS))
        .selectExpr("classifierseq", "createdate AS joined", "removedate AS departed")
    )
    return (
        exports["classifiers"]
        .where(version_filter)
        .withColumnsRenamed(_COLUMN_ALIASES)
        .join(memberships, "classifierseq")
    )


def get_credit_mapping(exports: Exports, day: date | None = None) -> DataFrame:
    """Return the current mapping, or the mapping as of the start of ``day`` (UTC)."""
    version_filter = (
        is_current_as_of(datetime.combine(day, time(), UTC)) if day else is_live()
    )
    return MAPPING.conform(_join_entry_versions(exports, version_filter))


def get_mapping_versions(exports: Exports) -> DataFrame:
    """Return all mapping row versions, each valid from ``recorded_from`` to ``recorded_to`` (exclusive)."""
    validity_columns = {
        "recorded_from": F.greatest("createdate", "joined"),
        "recorded_to": F.least("removedate", "departed"),
    }
    return _join_entry_versions(exports, F.lit(True)).withColumns(validity_columns)


def get_daily_mappings(exports: Exports, start_date: date, end_date: date) -> DataFrame:
    """Return the ``get_credit_mapping`` snapshot for every date in a range, identified by ``snapshot_date``."""
    first_date = F.greatest(
        first_midnight_from(F.col("recorded_from")), F.lit(start_date)
    )
    last_date = F.least(
        F.date_sub(first_midnight_from(F.col("recorded_to")), 1), F.lit(end_date)
    )
    snapshot_dates = F.explode(
        F.when(first_date <= last_date, F.sequence(first_date, last_date))
    )
    return MAPPING_HISTORY.conform(
        get_mapping_versions(exports).withColumn("snapshot_date", snapshot_dates)
    )


def _get_retention_cutoff(day: date) -> date:
    month = shift_month(day, -HISTORY_MONTHS)
    return month.replace(
        day=min(day.day, calendar.monthrange(month.year, month.month)[1])
    )


def publish_mapping(warehouse: Warehouse, mapping: DataFrame, day: date) -> DataFrame:
    """Publish the mapping, save it as the snapshot for ``day`` and drop snapshots older than five months."""
    published = warehouse.replace(MAPPING, mapping)
    warehouse.replace_partitions(
        MAPPING_HISTORY, published.withColumn("snapshot_date", F.lit(day)), [str(day)]
    )
    expired = [
        partition
        for partition in warehouse.partitions(MAPPING_HISTORY)
        if date.fromisoformat(partition) < _get_retention_cutoff(day)
    ]
    warehouse.clear_partitions(MAPPING_HISTORY, expired)
    return published


def lob_mapping(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the current mapping from event and credit type to line of business, and save a daily snapshot."""
    run = Run.open(spark, source_dir, settings)
    return publish_mapping(
        run.warehouse, get_credit_mapping(run.exports), settings.run_date
    )


def fill_mapping_history(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill missing daily mapping snapshots for the last five months."""
    run = Run.open(spark, source_dir, settings)
    day = settings.run_date
    run.warehouse.append_partitions(
        MAPPING_HISTORY,
        get_daily_mappings(run.exports, _get_retention_cutoff(day), day),
    )
    return run.warehouse.read(MAPPING_HISTORY)
