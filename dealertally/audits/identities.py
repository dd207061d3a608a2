"""Detection of connections claimed with a reused device, SIM or phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.conditions import is_event
from dealertally.operators.components import connected_components
from dealertally.operators.joins import lookup_join
from dealertally.rules import CONNECTION
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.schemas import CONTRACT_KEY
from dealertally.sources.scratch import ScratchFolder, truncate_lineage

# Only identifiers of the same kind link two contracts.
IDENTIFIER_KINDS = {
    "iccid": "sim",
    "imei1": "device",
    "imei2": "device",
    "msisdn": "number",
    "portin_msisdn": "number",
}


def repeated_device_claims(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return devices claimed on more than one connection or upgrade, with the partner count and date range."""
    sales = Run.open(spark, source_dir, settings).exports["sales_activity"]
    return (
        sales.where(is_event(CONNECTION))
        .withColumn("imei", F.explode(F.array(F.trim("imei1"), F.trim("imei2"))))
        .where(F.col("imei").rlike(r"^(?!0{15})\d{15}\z"))
        .groupBy("imei")
        .agg(
            F.count_distinct(F.struct(*CONTRACT_KEY)).alias("claim_count"),
            F.count_distinct("partner_code").alias("partner_count"),
            F.min("accounting_date").alias("first_date"),
            F.max("accounting_date").alias("last_date"),
        )
        .where("claim_count > 1")
    )


def _build_identifier_edges(connections: DataFrame) -> DataFrame:
    """Link contracts that share an identifier to the one with the lowest key, giving O(n) edges, not O(n^2)."""
    prefixed_ids = [
        F.concat(F.lit(f"{kind}:"), F.trim(column))
        for column, kind in IDENTIFIER_KINDS.items()
    ]
    contract_identifiers = connections.select(
        "contract", F.explode(F.array(*prefixed_ids)).alias("identifier")
    ).where(F.col("identifier").rlike(r"^[a-z]+:0*[1-9]\d*\z"))
    shared_identifiers = (
        contract_identifiers.groupBy("identifier")
        .agg(F.min("contract").alias("first_holder"), F.count("*").alias("holdings"))
        .where("holdings > 1")
    )
    return lookup_join(
        contract_identifiers, shared_identifiers, "identifier", "inner"
    ).select("contract", "first_holder")


def subscriber_identity_groups(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group contracts into connected components by shared SIM, device or number, labeled by lowest contract key."""
    sales = Run.open(spark, source_dir, settings).exports["sales_activity"]
    connections = sales.where(is_event(CONNECTION)).dropna(subset=CONTRACT_KEY)
    connections = connections.withColumn("contract", F.struct(*CONTRACT_KEY))
    with ScratchFolder(spark) as scratch:
        components = connected_components(
            _build_identifier_edges(connections), scratch
        ).withColumnRenamed("node", "contract")
        members = truncate_lineage(
            lookup_join(connections, components, "contract")
            .select(
                "contract",
                F.coalesce("component", "contract").alias("component"),
                "partner_code",
            )
            .distinct()
        )
    group_stats = members.groupBy("component").agg(
        F.count_distinct("contract").alias("group_size"),
        F.count_distinct("partner_code").alias("partner_count"),
    )
    return lookup_join(
        members.drop("partner_code").distinct(), group_stats, "component", "inner"
    ).selectExpr(
        "contract.*",
        "component.order_id AS group_order_id",
        "component.line_number AS group_line_number",
        "group_size",
        "partner_count",
    )
