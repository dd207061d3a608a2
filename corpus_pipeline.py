"""Five-stage pipeline that builds a training data mixture from raw documents.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except
the last preserve their input columns, including any extra ones. Every stage accepts empty input and processes
long texts without truncation. See each stage for its handling of null, empty and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.llm.corpus import WORD_PATTERN
from dealertally.llm.decontamination import drop_contaminated
from dealertally.llm.language_id import filter_languages, fit_language_model
from dealertally.llm.line_dedup import dedup_lines
from dealertally.llm.minhash import drop_near_duplicates
from dealertally.llm.queries import mix_to_recipe, read_table
from dealertally.sources.scratch import Lifetime, ScratchFolder, truncate_lineage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language. Drop texts that are null, have no letters or match no language."""
    return filter_languages(docs, fit_language_model(docs), min_score=0.5)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that are near-duplicates of earlier lines and update ``n_chars``.

    A document that loses more than 80% of its text is dropped as a near-duplicate to avoid leaving a fragment.
    Documents that had no words to begin with are kept. Duplicate rows have the same lines removed.
    """
    metadata = F.struct("*").dropFields("text").alias("others")
    deduped = dedup_lines(
        docs.select("doc_id", "text", F.octet_length("text").alias("bytes"), metadata),
        threshold=0.8,
    )
    has_removed_lines = F.size("removed_lines") > 0
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(has_removed_lines, F.length("text")).otherwise(
            F.col("others.n_chars")
        ),
    }
    columns = [
        updates.get(name, F.col("others")[name]).alias(name) for name in docs.columns
    ]
    has_enough_text = F.col("text").rlike(WORD_PATTERN) & (
        5 * F.octet_length("text") >= F.col("bytes")
    )
    return deduped.where(~has_removed_lines | has_enough_text).select(*columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate cluster. Texts without words never match."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one mixture row per document and epoch. Texts without words are excluded; null names form a group."""
    return mix_to_recipe(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is materialized as Parquet; only the final one is retained."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchFolder(spark) as scratch:
        for _, stage in STAGES[:-1]:
            with Lifetime(spark):
                docs = scratch.keep(stage(spark, docs, sf_dir))
        return truncate_lineage(STAGES[-1][1](spark, docs, sf_dir))
