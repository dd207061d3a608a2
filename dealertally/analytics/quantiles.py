"""Approximate amount quantiles per credit type, as a baseline for detecting outlier payments."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.functions.money import MONEY
from dealertally.functions.text import normalize_code
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The KLL sketch is exact for up to this many values; beyond that, the rank error is about 0.1%.
_KLL_SKETCH_SIZE = 4000

# Amounts are sketched as integer multiples of this unit; ``percentile_approx`` would cast them to double.
_UNIT = Decimal("0.0001")


def approx_credit_quantiles(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper percentiles of the amounts per period and credit type."""
    run = Run.open(spark, source_dir, settings)
    scaled_amount = (F.col("credit_amount") * int(1 / _UNIT)).cast("bigint")
    quantile_cols = [
        (F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)) * _UNIT)
        .cast(MONEY)
        .alias(name)
        for name, rank in QUANTILES.items()
    ]
    return (
        run.in_scope(run.exports["credits"])
        .dropna(subset=["period", "credit_type", "credit_amount"])
        .groupBy("period", normalize_code("credit_type").alias("credit_type"))
        .agg(
            F.count("*").alias("credit_count"),
            F.min("credit_amount").alias("min_amount"),
            F.max("credit_amount").alias("max_amount"),
            F.kll_sketch_agg_bigint(scaled_amount, _KLL_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "period",
            "credit_type",
            "credit_count",
            "min_amount",
            *quantile_cols,
            "max_amount",
        )
    )
