"""Incremental exact deduplication of documents against a persistent index of previously seen texts.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest. Each batch is aggregated to one
row per digest and merge-joined with the index in a single pass. A sort-merge anti-join against the matched entries
leaves the new digests, which are appended. The index is never shuffled or rewritten, and needs no
sorting while it has one file per bucket. Duplicates are counted with map-side aggregation.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.llm.corpus import (
    document_key,
    lower_ascii,
    select_documents_by_key,
    configure_corpus_session,
    text_or_empty,
)
from dealertally.operators.joins import lookup_join
from dealertally.session import set_conf_defaults
from dealertally.sources.scratch import truncate_lineage, register_table_for_cleanup
from dealertally.sources.storage import Storage

_BUCKET_LAYOUT_PREFIX = "buckets-"
# Lets Spark rely on the sort order of a bucket that has a single file.
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class DigestIndex:
    """A persistent digest index under ``folder``, created on first use. Concurrent writers are not supported.

    Texts are duplicates if they are identical after ASCII lowercasing. Null is treated as empty, and long texts
    are not truncated. The first batch containing a text determines its canonical document: the row with the largest
    ``doc_id``, or a null ID if there is no other. ``buckets`` only applies to a new index and defaults to the
    session's shuffle partition count; use about one bucket per five million expected texts.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        configure_corpus_session(spark)
        set_conf_defaults(spark, _BUCKET_ORDERING_CONF)
        storage = Storage(spark, folder)
        stored_bucket_counts = [
            name.removeprefix(_BUCKET_LAYOUT_PREFIX)
            for name in storage.names(folder)
            if name.startswith(_BUCKET_LAYOUT_PREFIX)
        ]
        self.buckets = int(
            stored_bucket_counts[0]
            if stored_bucket_counts
            else buckets or spark.conf.get("spark.sql.shuffle.partitions")
        )
        location = storage.absolute(f"{folder}/{_BUCKET_LAYOUT_PREFIX}{self.buckets}")
        storage.make_folder(location)
        self._spark = spark
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        if not spark.catalog.tableExists(self._table):
            spark.sql(
                f"CREATE TABLE {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{location}}",
                location=location,
            )
            register_table_for_cleanup(self._table)

    def entries(self) -> DataFrame:
        """Return the ``digest`` and ``keep_id`` of each indexed text."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def seen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is in the index, along with the indexed ``keep_id``."""
        return digests.join(self.entries().hint("merge"), "digest")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return a deduplication decision for every row, including duplicates.

        The columns are ``doc_id``, ``keep_id`` (the canonical document's ID), ``group_size`` (rows in this batch
        with the same text), ``kept`` and ``text_sha256``. This is idempotent: retrying a batch, for example after
        a failure, appends only missing digests and returns the same decisions.
        """
        return self._decide(docs).select(
            "doc.doc_id",
            "keep_id",
            "group_size",
            "kept",
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return its canonical documents, one row per text, with all columns."""
        canonical_keys = (
            self._decide(docs).where("kept").groupBy("digest").agg(F.min("doc"))
        )
        return select_documents_by_key(docs, canonical_keys.drop("digest"))

    def compacted(self, folder: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index to a new folder, compacting the per-batch files into one sorted file per bucket."""
        target = DigestIndex(self._spark, folder, buckets or self.buckets)
        target._append(target.unseen(self.entries()))
        return target

    def _append(self, entries: DataFrame) -> None:
        """Append entries with one task per bucket, so a batch adds at most one sorted file to each bucket."""
        entries.repartition(self.buckets, "digest").write.insertInto(self._table)

    def _decide(self, docs: DataFrame) -> DataFrame:
        digest = F.unhex(F.sha2(lower_ascii(text_or_empty()), 256))
        digests = truncate_lineage(docs.select(document_key(), digest.alias("digest")))
        groups = digests.groupBy("digest").agg(
            F.max("doc.doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        # Materialize, or the optimizer would push the anti-join below the aggregation when few digests match the index.
        groups = truncate_lineage(groups)
        existing_entries = truncate_lineage(self.seen(groups.drop("keep_id")))
        new_entries = groups.join(
            existing_entries.select("digest").hint("merge"), "digest", "left_anti"
        )
        self._append(new_entries.drop("group_size"))
        batch_entries = new_entries.unionByName(existing_entries)
        return lookup_join(digests, batch_entries, "digest").withColumn(
            "kept", F.expr("doc.doc_id <=> keep_id")
        )
