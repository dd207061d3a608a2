"""GL code, VAT and credit type lookups derived from the classifier trees."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.functions.text import normalize_code
from dealertally.operators.versions import latest_version
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.exports import Exports

GL_STRINGS = "GL STRINGS"
LOCATION = "LOCATION"
CREDIT_MAPPINGS = "CREDIT MAPPINGS"

# Each tree's lookup key column holds an earning group, or a VAT location for LOCATION.
_KEY_COLUMN_BY_TREE = {
    GL_STRINGS: "genericattribute1",
    LOCATION: "genericattribute1",
    CREDIT_MAPPINGS: "genericattribute3",
}
_LEDGER_COLUMN_EXPRS = [
    "genericattribute4 AS gl_code",
    "genericnumber1 AS vat_rate",
    "genericnumber2 AS vat_code",
]


def build_classifier_lookup(exports: Exports, tree: str) -> DataFrame:
    """Build a classifier tree's lookup table, with one row per ``lookup_key``.

    The latest entry per key is selected across all trees before filtering by tree membership. A removed entry
    can therefore still be selected, and a newer entry in another tree excludes the key from this lookup.
    """
    classifiers = (
        exports["classifiers"]
        .withColumn("lookup_key", F.col(_KEY_COLUMN_BY_TREE[tree]))
        .dropna(subset="lookup_key")
    )
    entries = latest_version(
        classifiers,
        ["lookup_key"],
        ["removedate", "effectivestartdate", "classifierseq"],
    )
    memberships = latest_version(
        exports["category_classifiers"],
        ["classifierseq"],
        ["removedate", "categoryclassifiersseq"],
    )
    tree_entries = entries.join(
        memberships.where(normalize_code("tree_name") == tree),
        "classifierseq",
        "left_semi",
    )
    ledger_exprs = [] if tree == CREDIT_MAPPINGS else _LEDGER_COLUMN_EXPRS
    return tree_entries.selectExpr("lookup_key", "classifierseq", "name", *ledger_exprs)


def classifier_lookups(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the GL code, VAT and credit type lookups exactly as used by invoices and payments."""
    exports = Run.open(spark, source_dir, settings).exports
    lookups = [
        build_classifier_lookup(exports, tree).select(F.lit(tree).alias("lookup"), "*")
        for tree in _KEY_COLUMN_BY_TREE
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), lookups
    )
