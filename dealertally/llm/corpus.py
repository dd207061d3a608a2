"""Shared Spark helpers for corpus operators: document keys, derived columns and scratch workspaces."""

from __future__ import annotations

import itertools
import pickle
import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.operators.joins import lookup_join
from dealertally.session import apply_tuning
from dealertally.sources.scratch import ScratchFolder

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_corpus_session(spark: SparkSession) -> None:
    """Tune the session and limit Arrow batches to 8 MB, unless a limit is already configured."""
    apply_tuning(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Yield a scratch folder for a pipeline. Each step is materialized, so its shuffle files are freed when it ends."""
    configure_corpus_session(spark)
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ScratchFolder(spark) as scratch:
            yield scratch
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a sortable composite key ``doc`` that distinguishes documents even if IDs are null or duplicated."""
    doc_id = F.col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    return F.struct(*fields).alias("doc")


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for i in itertools.count() if (name := f"_spare{i}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns. It is evaluated once, even with a downstream filter."""
    temp_name = get_unused_column_name(df)
    df = df.withColumn(temp_name, F.explode(F.array(struct_column)))
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def with_lookup_columns(
    df: DataFrame,
    lookup: DataFrame,
    join_key: Column,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add columns derived from the single row of ``lookup`` whose first column equals ``join_key``.

    ``build_columns`` receives the matching row as a struct, which is null if there is no match.
    """
    temp_name = get_unused_column_name(df)
    joined = lookup_join(
        df,
        lookup.select(F.struct("*").alias(temp_name)),
        join_key == F.col(temp_name)[lookup.columns[0]],
    )
    return joined.withColumns(build_columns(F.col(temp_name))).drop(temp_name)


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each document key in the single-column DataFrame ``keys``."""
    temp_name = get_unused_column_name(docs)
    deduplicated = docs.withColumn(temp_name, document_key()).dropDuplicates(
        [temp_name]
    )
    return deduplicated.join(
        keys.toDF(temp_name).distinct(), temp_name, "left_semi"
    ).drop(temp_name)
