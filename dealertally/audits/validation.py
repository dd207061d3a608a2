"""Validate the fact exports before a period close.

Violations are rare, so rows are pre-filtered using only keys and hashes, and only candidate rows are shuffled
in full. Each rule is then evaluated on the candidates' actual values.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.conditions import has_transaction_key
from dealertally.dimensions.partners import partner_code
from dealertally.functions.money import or_zero
from dealertally.functions.text import any_of
from dealertally.operators.joins import lookup_join, conditional_lookup_join
from dealertally.operators.merge import flag_matched, anti_join
from dealertally.operators.sieve import hash_keys, find_duplicate_hashes, sift
from dealertally.run import Run
from dealertally.session import run_concurrently
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.exports import Exports, with_business_names
from dealertally.sources.schemas import FACT_AMOUNTS, TRANSACTION_KEY
from dealertally.sources.scratch import ScratchFolder
from dealertally.sources.warehouse import Table

_TRANSACTION_TABLES = ("sales_activity", "credits")


def _build_row_rules(table: str) -> dict[str, Column]:
    """Return the violation condition for each row-level rule, keyed by rule name."""
    rules = {
        "unknown_partner": ~F.col("_has_partner"),
        "unknown_period": ~F.col("_has_period"),
        "null_amount": F.col(FACT_AMOUNTS[table]).isNull(),
    }
    return (
        {**rules, "null_key": ~has_transaction_key()}
        if table in _TRANSACTION_TABLES
        else rules
    )


def _find_row_violations(
    exports: Exports, df: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    partners = (
        exports["participants"].select(partner_code().alias("partner_code")).dropna()
    )
    periods = exports["pay_periods"].selectExpr("name AS period").dropna()
    violated_rules = F.array_compact(
        F.array(*[F.when(is_violated, name) for name, is_violated in rules.items()])
    )
    unknown_partners = anti_join(
        df.select("partner_code").distinct(), partners, ["partner_code"]
    )
    has_other_violation = any_of(
        is_violated for name, is_violated in rules.items() if name != "unknown_partner"
    )
    return (
        df.transform(flag_matched, periods, ["period"], "_has_period")
        .transform(
            sift,
            ["partner_code"],
            hash_keys(unknown_partners, ["partner_code"]),
            has_other_violation,
        )
        .transform(flag_matched, partners, ["partner_code"], "_has_partner")
        .select(
            *df.columns,
            F.explode(violated_rules).alias("rule"),
            F.lit(1).alias("row_count"),
        )
    )


def _find_group_violations(
    exports: Exports, table: str, df: DataFrame, scratch: ScratchFolder
) -> dict[str, DataFrame]:
    """Return the violations of each cross-row rule. Duplicates are listed once, with their ``row_count``."""
    columns = df.drop("feed").columns
    dedup_key = TRANSACTION_KEY if table == "sales_activity" else columns
    candidates = sift(df, dedup_key, find_duplicate_hashes(df, dedup_key))
    variants = scratch.keep(
        candidates.groupBy(*columns).agg(F.count("*").alias("row_count"))
    )
    violations = {
        "repeated_row": variants.where("row_count > 1").withColumn(
            "row_count", F.col("row_count") - 1
        )
    }
    if table == "sales_activity":
        variant_counts = variants.groupBy(*TRANSACTION_KEY).agg(
            F.count_if(has_transaction_key()).alias("variants")
        )
        conflicting_keys = variant_counts.where("variants > 1")
        violations["conflicting_key"] = conditional_lookup_join(
            variants, conflicting_keys, TRANSACTION_KEY, "left_semi", nulls_equal=True
        )
    if table == "credits":
        credit_keys = (
            df.where(has_transaction_key()).select(*TRANSACTION_KEY).distinct()
        )
        sale_keys = exports["sales_activity"].select(*TRANSACTION_KEY).distinct()
        orphan_keys = scratch.keep(
            credit_keys.join(sale_keys.hint("merge"), TRANSACTION_KEY, "left_anti")
        )
        candidates = sift(df, TRANSACTION_KEY, hash_keys(orphan_keys, TRANSACTION_KEY))
        orphans = lookup_join(candidates, orphan_keys, TRANSACTION_KEY, "left_semi")
        violations["no_sale"] = orphans.withColumn("row_count", F.lit(1))
    return violations


def _validate(run: Run, table: str) -> DataFrame:
    """Quarantine a table's invalid rows, once per violated rule, and return the counts per rule."""
    df = with_business_names(table, run.exports.checked(table))
    with ScratchFolder(run.spark) as scratch:
        row_rules = _build_row_rules(table)
        group_violations = _find_group_violations(run.exports, table, df, scratch)
        invalid_rows = _find_row_violations(run.exports, df, row_rules)
        for rule, violations in group_violations.items():
            invalid_rows = invalid_rows.unionByName(
                violations.withColumn("rule", F.lit(rule)), allowMissingColumns=True
            )
        quarantined = run.warehouse.replace(
            Table.like(f"quarantine/{table}", invalid_rows), invalid_rows
        )
    rule_names = [*row_rules, *group_violations]
    return (
        df.agg(F.count("*").alias("total_rows"))
        .withColumn("rule", F.explode(F.lit(rule_names)))
        .join(
            quarantined.groupBy("rule").agg(F.sum("row_count").alias("bad_rows")),
            "rule",
            "left",
        )
        .select(
            F.lit(table).alias("table_name"),
            "rule",
            or_zero("bad_rows").alias("bad_rows"),
            "total_rows",
        )
    )


def source_validation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the fact exports' schemas and rows, quarantine invalid rows and count them per rule."""
    run = Run.open(spark, source_dir, settings)
    results = run_concurrently(
        spark, [partial(_validate, run, table) for table in FACT_AMOUNTS]
    )
    return reduce(DataFrame.unionByName, results)
