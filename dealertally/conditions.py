"""Shared filter predicates for sales and credits. They expect business column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealertally import rules
from dealertally.functions.text import normalize_code, is_true
from dealertally.sources.schemas import TRANSACTION_KEY


def is_event(*event_types: str) -> Column:
    return normalize_code("event_type").isin(*event_types)


def has_transaction_key() -> Column:
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in TRANSACTION_KEY))


def is_volume_count() -> Column:
    return is_true(normalize_code("event_description") == rules.VOLUME_COUNT)


def is_unreported_credit() -> Column:
    """Match count-only credits, which are excluded from all statements and feeds."""
    return is_volume_count() | is_true(
        normalize_code("credit_type").isin(rules.UNREPORTED_CREDIT_TYPES)
    )


def is_tracking_only_credit() -> Column:
    """Match credits that are not payable because at least one report treats them as count-only."""
    return is_unreported_credit() | is_true(
        normalize_code("credit_type").isin(rules.TRACKING_CREDIT_TYPES)
    )


def is_earning_credit() -> Column:
    """Match credits whose type indicates that commission was paid on the sale; null if the type is null."""
    return ~F.upper("credit_type").isin(rules.TRACKING_CREDIT_TYPES)


def is_legacy_sale() -> Column:
    return is_true(normalize_code("data_source") == rules.LEGACY_SOURCE.upper())


def is_commissionable_source(upper_case_source: Column) -> Column:
    """Match sales whose source is paid by this commission run; null if the source is null."""
    return ~upper_case_source.isin(
        [source.upper() for source in rules.SOURCES_PAID_ELSEWHERE]
    )
