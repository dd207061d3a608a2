"""Audit credits whose mapping has changed since they were calculated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.dimensions.mapping import get_credit_mapping, get_mapping_versions
from dealertally.functions.money import total
from dealertally.operators.intervals import coverage, join_in_force, merge_stretches
from dealertally.operators.joins import lookup_join
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.exports import Exports

_KEY = ["event_type", "credit_type"]


def _get_historical_lob_intervals(exports: Exports) -> DataFrame:
    """Return non-overlapping mapping intervals per key, each with its minimum ``lob`` in the ``old`` struct."""
    versions = get_mapping_versions(exports)
    intervals = coverage(
        versions, _KEY, "recorded_from", "recorded_to", {"entries": F.lit(True)}
    )
    is_active = F.expr("recorded_from <= from_date AND from_date < recorded_to")
    return (
        intervals.join(versions, _KEY)
        .groupBy(*intervals.columns)
        .agg(F.min(F.when(is_active, F.col("lob"))).alias("lob"))
        .withColumn("old", F.when(F.col("entries") > 0, F.struct("lob")))
        .transform(merge_stretches, _KEY, "old")
    )


def mapping_change_impact(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize credits that gained, lost or changed their line of business since they were calculated.

    Both mappings are first reduced to one row per key and point in time, so a credit is counted once even if
    multiple entries match it.
    """
    run = Run.open(spark, source_dir, settings)
    current_mapping = (
        get_credit_mapping(run.exports)
        .groupBy(*_KEY)
        .agg(F.struct(F.min("lob").alias("lob")).alias("new"))
    )
    change_type = (
        F.when(F.isnull("new"), "UNMAPPED")
        .when(F.isnull("old"), "MAPPED")
        .otherwise("MOVED")
    )
    return (
        run.in_scope(run.exports["credits"])
        .where(F.col("credit_generated_date").isNotNull())
        .transform(
            join_in_force,
            _get_historical_lob_intervals(run.exports),
            _KEY,
            "credit_generated_date",
        )
        .transform(lookup_join, current_mapping, _KEY)
        .where("NOT old <=> new")
        .withColumns(
            {
                "change": change_type,
                "old_lob": F.col("old.lob"),
                "new_lob": F.col("new.lob"),
            }
        )
        .groupBy(
            "period", "partner_code", "credit_type", "change", "old_lob", "new_lob"
        )
        .agg(
            F.count("*").alias("credit_count"),
            total("credit_amount").alias("credit_total"),
        )
    )
