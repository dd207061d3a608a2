"""Partner (dealer) dimension, built from versioned payee records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.operators.joins import lookup_join
from dealertally.operators.versions import is_live, latest_version
from dealertally.rules import PARTNER_PREFIX
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings

PARTICIPANT_VERSION_ORDER = ["removedate", "effectivestartdate", "payeeseq"]


def partner_code() -> Column:
    """Format a participant's ``partner_id`` as the partner code used in the fact tables."""
    return F.concat(F.lit(PARTNER_PREFIX), "partner_id")


def get_latest_partners(participants: DataFrame) -> DataFrame:
    """Return each partner's latest version, even if removed, with ``partner_code`` and ``partner_name``."""
    versions = participants.where(F.col("partner_id").isNotNull())
    return latest_version(
        versions, ["partner_id"], PARTICIPANT_VERSION_ORDER
    ).withColumns({"partner_code": partner_code(), "partner_name": F.col("lastname")})


def with_partner(
    rows: DataFrame, participants: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join the given partner columns onto each row. ``how="inner"`` drops rows with unknown partners."""
    return lookup_join(
        rows,
        get_latest_partners(participants).select("partner_code", *columns),
        "partner_code",
        how,
    )


def latest_participants(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per partner with its latest name, payment details and version count."""
    participants = Run.open(spark, source_dir, settings).exports["participants"]
    details = F.struct(
        "payeeseq",
        F.col("lastname").alias("partner_name"),
        "vat_location",
        "payable_ref",
        "vat_fraction",
        is_live().alias("is_live"),
    )
    return (
        participants.where(F.col("partner_id").isNotNull())
        .distinct()
        .groupBy(partner_code().alias("partner_code"))
        .agg(
            F.max_by(details, F.struct(*PARTICIPANT_VERSION_ORDER)).alias("newest"),
            F.count("*").alias("versions"),
        )
        .select("partner_code", "newest.*", "versions")
    )
