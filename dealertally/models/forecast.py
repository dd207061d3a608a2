"""Forecast each partner's monthly commission from the preceding months."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.functions.money import or_zero, sum_or_zero
from dealertally.functions.periods import is_monthly, month_start, shift_month
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.exports import once_across_feeds
from dealertally.sources.scratch import ScratchFolder, truncate_lineage

# Number of preceding months used for a month's features. Training still uses the full history.
LOOKBACK_MONTHS = 6

# Floor on residuals, in pounds, so that a perfect fit does not get an infinite weight.
_MIN_RESIDUAL = 1.0


def partner_histories(deposits: DataFrame, month: date) -> DataFrame:
    """Return each partner with deposits before ``month``, with all its ``earlier`` monthly amounts, newest first."""
    lag = F.col("months_back")

    def sum_at_lag(months_back: int) -> Column:
        return sum_or_zero(F.when(lag == months_back, F.col("amount")))

    lags = F.sequence(F.lit(1), F.col("age") + LOOKBACK_MONTHS)
    lagged_amounts = F.transform(
        lags, lambda months_back: or_zero(F.try_element_at("earlier", months_back))
    )
    return (
        once_across_feeds(
            deposits.where(
                is_monthly(F.col("period")) & F.col("partner_code").isNotNull()
            )
        )
        .groupBy("partner_code", "period")
        .agg(F.sum("deposit_amount").alias("amount"))
        .withColumn(
            "months_back",
            F.months_between(F.lit(month), month_start(F.col("period"))).cast("int"),
        )
        .groupBy("partner_code")
        .agg(
            F.count_if(lag > 0).cast("int").alias("history_months"),
            sum_at_lag(1).alias("last_amount"),
            sum_at_lag(0).alias("actual_amount"),
            F.max(lag).alias("age"),
            F.map_from_entries(
                F.collect_list(F.struct(lag, F.col("amount").cast("double")))
            ).alias("earlier"),
        )
        .where("history_months > 0")
        .withColumn("earlier", lagged_amounts)
    )


def _features(months_back: Column) -> dict[str, Column]:
    """Build features from the lookback window preceding the month at offset ``months_back``."""
    window = F.slice("earlier", months_back + 1, LOOKBACK_MONTHS)
    half_size = LOOKBACK_MONTHS // 2

    def mean(values: Column, start: int, count: int) -> Column:
        return sum(values[i] for i in range(start, start + count)) / count

    return {
        "last": window[0],
        "recent_mean": mean(window, 0, half_size),
        "older_mean": mean(window, half_size, half_size),
        "median": mean(F.sort_array(window), half_size - 1, 2),
    }


def _weighted_sum(
    features: Mapping[str, Column], weights: Mapping[str, float]
) -> Column:
    return sum(features[name] * weight for name, weight in weights.items())


def fit_least_absolute_deviations(
    training_df: DataFrame, label_col: str, tolerance: float = 1e-4
) -> dict[str, float]:
    """Fit linear weights that predict ``label_col`` from the other columns with minimum absolute error.

    Spark ML has no L1 loss, so this uses iteratively reweighted least squares. Each iteration is one
    aggregation that reduces the data to the normal equations, whose size depends only on the feature count.
    Fitting stops at the first iteration whose relative improvement in error is below ``tolerance``.
    """
    features = {name: F.col(name) for name in training_df.columns if name != label_col}
    sum_exprs = [
        f"sum({row} * {column} / _error)"
        for row in features
        for column in (*features, label_col)
    ]
    weights = dict.fromkeys(features, 1 / len(features))
    previous_error = np.inf
    while True:
        residual = F.greatest(
            F.abs(F.col(label_col) - _weighted_sum(features, weights)),
            F.lit(_MIN_RESIDUAL),
        )
        error, *sums = (
            training_df.withColumn("_error", residual)
            .selectExpr("sum(_error)", *sum_exprs)
            .first()
        )
        if error is None or error >= (1 - tolerance) * previous_error:
            return weights
        equations = np.reshape(sums, (len(features), -1))
        previous_error = error
        weights = dict(
            zip(
                features,
                np.linalg.lstsq(equations[:, :-1], equations[:, -1])[0].tolist(),
                strict=True,
            )
        )


def training_examples(histories: DataFrame) -> DataFrame:
    """Return the ``amount`` and features for every month after each partner's first."""
    lag = F.col("months_back")
    months = histories.where("age > 1").withColumn(
        "months_back", F.explode(F.sequence(F.lit(1), F.col("age") - 1))
    )
    features = [feature.alias(name) for name, feature in _features(lag).items()]
    return months.select(F.element_at("earlier", lag).alias("amount"), *features)


def with_forecast(histories: DataFrame) -> DataFrame:
    """Fit one autoregressive model across all partners and add the next month's ``forecast``.

    The fit minimizes absolute error, so that a few very large partners or one-off payments don't dominate it.
    """
    with ScratchFolder(histories.sparkSession) as scratch:
        weights = fit_least_absolute_deviations(
            scratch.keep(training_examples(histories)), "amount"
        )
    return histories.withColumn("forecast", _weighted_sum(_features(F.lit(0)), weights))


def commission_forecast(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each partner's forecast and actual deposits for the month being closed."""
    deposits = Run.open(spark, source_dir, settings).exports["deposits"]
    histories = truncate_lineage(
        partner_histories(deposits, shift_month(settings.run_date, -1))
    )
    return with_forecast(histories).select(
        "partner_code", "history_months", "last_amount", "actual_amount", "forecast"
    )
