"""Segment partners into peer groups with a similar business mix."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.conditions import is_event
from dealertally.functions.text import normalize_code
from dealertally.rules import CLAWBACK, CONNECTION, TOPUP
from dealertally.run import Run
from dealertally.session import run_concurrently
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.schemas import TRANSACTION_KEY
from dealertally.sources.scratch import truncate_lineage

SHARES = ["connection_share", "clawback_share", "topup_share", "shipment_share"]

# With fewer transactions than this, a partner's business mix is not meaningful.
MIN_TRANSACTIONS = 10

# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = range(4)


def business_mix(sales: DataFrame) -> DataFrame:
    """Return each event type's share of transactions, per partner with at least ``MIN_TRANSACTIONS``."""
    flags = [
        is_event(CONNECTION),
        is_event(CLAWBACK),
        is_event(TOPUP),
        normalize_code("event_type").endswith("SHIPMENT"),
    ]
    shares = [
        (F.count_if(flag) / F.count("*")).alias(name)
        for name, flag in zip(SHARES, flags, strict=True)
    ]
    return (
        sales.where(F.col("partner_code").isNotNull())
        .select("partner_code", *TRANSACTION_KEY)
        .distinct()
        .groupBy("partner_code")
        .agg(F.count("*").alias("transactions"), *shares)
        .where(F.col("transactions") >= MIN_TRANSACTIONS)
    )


def partner_segments(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    segments: int = 4,
) -> DataFrame:
    """Cluster partners by their shares of connections, clawbacks, top-ups and shipments."""
    mix_df = truncate_lineage(
        business_mix(Run.open(spark, source_dir, settings).exports["sales_activity"])
    )
    if mix_df.select(*SHARES).distinct().count() < 2:
        return mix_df.withColumn("segment", F.lit(0))
    features_df = VectorAssembler(inputCols=SHARES, outputCol="features").transform(
        mix_df
    )
    estimators = [
        KMeans(k=segments, seed=seed, maxIter=100, predictionCol="segment")
        for seed in _SEEDS
    ]
    models = run_concurrently(
        spark, [partial(estimator.fit, features_df) for estimator in estimators]
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
