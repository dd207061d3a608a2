"""Estimate the probability that a connection is clawed back, so that finance can hold a reserve."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.conditions import is_event
from dealertally.functions.text import normalize_code, is_true, null_to_empty
from dealertally.rules import CLAWBACK, CONNECTION
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.schemas import CONTRACT_KEY
from dealertally.sources.scratch import truncate_lineage

_CATEGORICAL_COLUMNS = [
    "channel",
    "commitment_type",
    "customer_type",
    "service_type",
    "contract_type",
]


def _features() -> dict[str, Column]:
    """Return the contract features available on the day of sale. Missing values form their own category."""
    return {
        **{name: null_to_empty(normalize_code(name)) for name in _CATEGORICAL_COLUMNS},
        "is_ported": is_true(F.trim("portin_msisdn") != ""),
        "has_price": is_true(F.col("tariff_price") > 0),
        "log_price": F.log1p(F.greatest("tariff_price", F.lit(0))),
    }


def contract_outcomes(sales: DataFrame) -> DataFrame:
    """Return one row per contract with its start date, first connection's features and clawback flag."""
    features = [feature.alias(name) for name, feature in _features().items()]
    is_dated_connection = is_event(CONNECTION) & F.col("accounting_date").isNotNull()
    connection = F.when(
        is_dated_connection,
        F.struct(F.col("accounting_date").alias("start_date"), *features),
    )
    return (
        sales.where(is_event(CONNECTION, CLAWBACK))
        .dropna(subset=CONTRACT_KEY)
        .groupBy(*CONTRACT_KEY)
        .agg(
            F.min(connection).alias("first"),
            F.bool_or(is_event(CLAWBACK)).alias("clawed_back"),
        )
        .where(F.col("first").isNotNull())
        .select(*CONTRACT_KEY, "first.*", "clawed_back")
    )


def with_risk_score(
    settled_contracts: DataFrame, recent_contracts: DataFrame
) -> DataFrame:
    """Score ``recent_contracts`` with a logistic regression trained on ``settled_contracts``.

    If the training data has only one class, no model is fitted and that label is used as the risk.
    """
    training_df = settled_contracts.withColumn(
        "label", F.col("clawed_back").cast("double")
    )
    clawback_rate = training_df.agg(F.avg("label")).first()[0] or 0.0
    if clawback_rate in (0.0, 1.0):
        return recent_contracts.withColumn("risk", F.lit(clawback_rate))
    hasher = FeatureHasher(
        inputCols=list(_features()), outputCol="features", numFeatures=2**13
    )
    model = Pipeline(stages=[hasher, LogisticRegression(regParam=0.005, tol=1e-4)]).fit(
        training_df
    )
    return model.transform(recent_contracts).withColumn(
        "risk", vector_to_array("probability")[1]
    )


def clawback_risk_model(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    since: date = date(2025, 10, 1),
) -> DataFrame:
    """Score each contract that started on or after ``since``, training only on earlier contracts."""
    contracts = truncate_lineage(
        contract_outcomes(
            Run.open(spark, source_dir, settings).exports["sales_activity"]
        )
    )
    is_recent = F.col("start_date") >= F.lit(since)
    scored = with_risk_score(contracts.where(~is_recent), contracts.where(is_recent))
    return scored.select(*CONTRACT_KEY, "start_date", "clawed_back", "risk")
